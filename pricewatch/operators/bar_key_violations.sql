-- Symbol dates in several fetches (view bar_versions), with distinct value tuples.
SELECT symbol, bar_date, count(DISTINCT fetched_at) AS fetches,
       count(DISTINCT struct_pack(open, high, low, close, adj_close, volume, dividend_amount, split_coef)) AS variants
FROM bar_versions GROUP BY ALL HAVING count(DISTINCT fetched_at) > 1
