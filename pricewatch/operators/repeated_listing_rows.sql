-- Listing ids occurring in several rows of one archived search day.
SELECT search_date, search_terms, id, count(*) AS rows,
       count(DISTINCT to_json(struct_pack(search_date, search_terms, id, title, condition, currency_id, price,
             original_price, installments_quantity, installments_rate, tags, attributes, seller_id,
             seller_nickname, address_state_id, address_state_name, seller_reputation, shipping_pick_up,
             shipping_free, shipping_logistic_type))) AS distinct_rows,
       count(DISTINCT price) AS distinct_prices
FROM listing_snapshots
GROUP BY ALL
HAVING count(*) > 1
