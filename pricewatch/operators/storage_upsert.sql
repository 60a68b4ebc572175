-- price_analysis after merging the summaries (view price_summary) by (day, search).
SELECT * FROM price_analysis p
WHERE NOT EXISTS (SELECT 1 FROM price_summary s WHERE p.search_date = s.search_date AND p.search_terms = s.search_terms)
UNION ALL
SELECT * FROM price_summary
