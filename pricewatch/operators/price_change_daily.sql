-- Day-over-day change of each search's median and min (view price_summary).
WITH p AS (
    SELECT search_terms, search_date, median, min,
           lag(search_date) OVER w AS prev_date, lag(median) OVER w AS prev_median, lag(min) OVER w AS prev_min
    FROM price_summary WINDOW w AS (PARTITION BY search_terms ORDER BY search_date)
)
SELECT search_terms, search_date, prev_date, median, prev_median,
       CASE WHEN prev_median <> 0 THEN 100.0 * (median - prev_median) / prev_median END AS median_change_pct,
       min, prev_min,
       CASE WHEN prev_min <> 0 THEN 100.0 * (min - prev_min) / prev_min END AS min_change_pct
FROM p WHERE prev_date IS NOT NULL
