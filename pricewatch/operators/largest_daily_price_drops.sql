-- The ten searches per day whose median fell the most (view price_change_daily).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY search_date ORDER BY median_change_pct, search_terms) AS rank
    FROM price_change_daily WHERE median_change_pct < 0
)
SELECT search_date, CAST(rank AS INTEGER) AS rank, search_terms, prev_date, median, prev_median, median_change_pct
FROM r WHERE rank <= 10
