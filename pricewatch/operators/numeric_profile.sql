-- Numeric column profile per search day over the cleaned rows (view clean_listings).
WITH long AS (
    SELECT search_date, search_terms, 'price' AS column_name, price AS value FROM clean_listings
    UNION ALL SELECT search_date, search_terms, 'original_price', original_price FROM clean_listings
    UNION ALL SELECT search_date, search_terms, 'installments_quantity', CAST(installments_quantity AS DOUBLE) FROM clean_listings
    UNION ALL SELECT search_date, search_terms, 'installments_rate', installments_rate FROM clean_listings
)
SELECT search_date, search_terms, column_name,
       count(value) AS count,
       sum(value::DECIMAL(38,10))::DOUBLE / nullif(count(value), 0) AS mean,
       stddev_samp(value) AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long
GROUP BY ALL
