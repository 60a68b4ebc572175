-- Stored versus recomputed statistics (view price_summary) per shared search day.
WITH s AS (
    SELECT search_date, search_terms, count(*) AS stored_rows, min(count) AS stored_count,
           min(mean) AS stored_mean, min(median) AS stored_median, min(min) AS stored_min
    FROM price_analysis GROUP BY ALL
)
SELECT s.search_date, s.search_terms, stored_rows, stored_count, n.count AS new_count,
       stored_mean, n.mean AS new_mean, stored_median, n.median AS new_median, stored_min, n.min AS new_min,
       n.median - stored_median AS median_diff
FROM s JOIN price_summary n USING (search_date, search_terms)
