-- Listings at the lowest price of each search day over the cleaned rows (view clean_listings).
WITH m AS (
    SELECT search_date, search_terms, min(price) AS lowest
    FROM clean_listings
    GROUP BY ALL
    HAVING min(price) IS NOT NULL
)
SELECT c.search_date, c.search_terms, c.id, min(c.price) AS price,
       min(c.seller_id) AS seller_id, arg_min(c.seller_nickname, c.seller_id) AS seller_nickname
FROM clean_listings c JOIN m USING (search_date, search_terms)
WHERE c.price = m.lowest
GROUP BY ALL
