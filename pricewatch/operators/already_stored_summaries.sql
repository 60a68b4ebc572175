-- Recomputed summary keys (view price_summary) already stored in price_analysis.
SELECT p.search_date, p.search_terms, count(*) AS stored_rows
FROM (SELECT DISTINCT search_date, search_terms FROM price_summary) i
JOIN price_analysis p USING (search_date, search_terms)
GROUP BY ALL
