-- price_analysis after appending the summaries (view price_summary) whose (day, search) is not stored.
SELECT * FROM price_analysis
UNION ALL
SELECT * FROM price_summary s
WHERE NOT EXISTS (SELECT 1 FROM price_analysis p WHERE p.search_date = s.search_date AND p.search_terms = s.search_terms)
