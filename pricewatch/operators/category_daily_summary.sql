-- Daily price statistics per product category over the cleaned rows (view clean_listings).
SELECT search_date, product_category,
       count(DISTINCT search_terms) AS searches,
       count(price) AS count,
       sum(price::DECIMAL(38,10))::DOUBLE / nullif(count(price), 0) AS mean,
       median(price) AS median,
       min(price) AS min
FROM clean_listings
GROUP BY ALL
