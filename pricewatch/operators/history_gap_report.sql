-- Days missing inside each search's history (stored price_analysis or view price_summary).
WITH d AS (
    SELECT search_terms, search_date FROM price_analysis
    UNION SELECT search_terms, search_date FROM price_summary
), s AS (SELECT search_terms, min(search_date) AS f, max(search_date) AS l FROM d GROUP BY ALL),
cal AS (SELECT search_terms, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM s)
SELECT search_terms, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.search_terms = cal.search_terms AND d.search_date = cal.missing_date)
