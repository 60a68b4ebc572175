-- Each listing's price changes between consecutive priced days (view clean_listings).
WITH d AS (
    SELECT search_terms, id, search_date, min(price) AS price
    FROM clean_listings WHERE price IS NOT NULL GROUP BY ALL
), p AS (
    SELECT *, lag(search_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
    FROM d WINDOW w AS (PARTITION BY search_terms, id ORDER BY search_date)
)
SELECT search_terms, id, search_date, prev_date, prev_price, price, price - prev_price AS change
FROM p WHERE prev_date IS NOT NULL AND price <> prev_price
