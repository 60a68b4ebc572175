-- products_filtered rows computed with DuckDB from the staged pairs (a view named staged).
SELECT search_date, search_terms, id, title, condition, currency_id, price,
       coalesce(original_price, price) AS original_price,
       installments_quantity, installments_rate,
       to_json(tags)::VARCHAR AS tags, to_json(attributes)::VARCHAR AS attributes,
       CAST(seller_id AS VARCHAR) AS seller_id, seller_nickname, address_state_id, address_state_name,
       seller_reputation, shipping_pick_up, shipping_free, shipping_logistic_type,
       product_category, product_name
FROM staged, range(copies)
WHERE stage IS NULL
