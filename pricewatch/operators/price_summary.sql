-- Daily price statistics over the cleaned rows (view clean_listings), computed with DuckDB.
SELECT search_date, search_terms,
       count(price) AS count,
       sum(price::DECIMAL(38,10))::DOUBLE / nullif(count(price), 0) AS mean,
       median(price) AS median,
       min(price) AS min
FROM clean_listings
GROUP BY search_date, search_terms
