-- Weekly price statistics per search over the cleaned rows (view clean_listings).
SELECT CAST(date_trunc('week', search_date) AS DATE) AS week_start, search_terms,
       count(DISTINCT search_date) AS days,
       count(price) AS count,
       sum(price::DECIMAL(38,10))::DOUBLE / nullif(count(price), 0) AS mean,
       median(price) AS median,
       min(price) AS min
FROM clean_listings
GROUP BY ALL
