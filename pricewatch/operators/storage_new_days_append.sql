-- price_analysis after appending the summaries (view price_summary) of days not stored yet.
SELECT * FROM price_analysis
UNION ALL
SELECT * FROM price_summary s
WHERE s.search_date NOT IN (SELECT search_date FROM price_analysis)
