-- Price statistics per search, day and seller region over the cleaned rows (view clean_listings).
SELECT search_date, search_terms, address_state_id,
       count(price) AS count, median(price) AS median, min(price) AS min,
       count(DISTINCT seller_id) AS sellers
FROM clean_listings
GROUP BY ALL
