-- The newest version of each bar (view bar_versions), numbered per symbol from its newest day.
WITH l AS (
    SELECT symbol, bar_date,
           arg_max(struct_pack(open, high, low, close, adj_close, volume, dividend_amount, split_coef, fetched_at), fetched_at) AS b
    FROM bar_versions GROUP BY ALL
)
SELECT symbol, bar_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.dividend_amount, b.split_coef,
       b.fetched_at, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) - 1 AS INTEGER) AS bar_index
FROM l
