-- price_analysis after appending the recomputed summaries (view price_summary) unless any day is stored.
SELECT * FROM price_analysis
UNION ALL
SELECT * FROM price_summary
WHERE NOT EXISTS (SELECT 1 FROM price_summary s JOIN price_analysis p USING (search_date))
