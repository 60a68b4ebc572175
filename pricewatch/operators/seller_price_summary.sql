-- Offers and lowest price per search day and seller over the cleaned rows (view clean_listings).
WITH s AS (
    SELECT search_date, search_terms, seller_id,
           count(DISTINCT id) AS offers, count(*) AS rows, min(price) AS min_price
    FROM clean_listings
    GROUP BY ALL
), d AS (
    SELECT search_date, search_terms, min(price) AS lowest FROM clean_listings GROUP BY ALL
)
SELECT s.*, coalesce(s.min_price = d.lowest, false) AS is_cheapest
FROM s JOIN d USING (search_date, search_terms)
