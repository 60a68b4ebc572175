-- Watchlist problems per search_terms and rule, with the entry count.
WITH e AS (SELECT search_terms, count(*) AS entries FROM watchlist GROUP BY ALL),
r AS (
    SELECT search_terms, 'repeated' AS rule FROM e WHERE entries > 1
    UNION SELECT search_terms, 'category_missing' FROM watchlist WHERE product_category IS NULL
    UNION SELECT search_terms, 'name_missing' FROM watchlist WHERE product_name IS NULL
    UNION SELECT search_terms, 'terms_too_long' FROM watchlist WHERE octet_length(encode(search_terms)) > 256
    UNION SELECT search_terms, 'category_too_long' FROM watchlist WHERE octet_length(encode(product_category)) > 50
    UNION SELECT search_terms, 'name_too_long' FROM watchlist WHERE octet_length(encode(product_name)) > 100
)
SELECT r.search_terms, r.rule, e.entries FROM r JOIN e USING (search_terms)
