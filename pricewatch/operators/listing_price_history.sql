-- When each listing was seen and its price range, over the cleaned rows (view clean_listings).
WITH d AS (
    SELECT search_terms, id, search_date, min(price) AS lo, max(price) AS hi
    FROM clean_listings GROUP BY ALL
), s AS (
    SELECT search_terms, id, min(search_date) AS first_seen, max(search_date) AS last_seen,
           count(*) AS days_seen, min(lo) AS min_price, max(hi) AS max_price
    FROM d GROUP BY ALL
)
SELECT s.*, d.lo AS last_price
FROM s JOIN d ON d.search_terms = s.search_terms AND d.id = s.id AND d.search_date = s.last_seen
