-- Every (listing, distinct watchlist entry) pair with the cleaning rule that drops it
-- (stage is null for kept rows) and the price band of its entry and day, computed with DuckDB.
WITH entries AS (
    SELECT search_terms, keywords, product_category, product_name, count(*) AS copies
    FROM watchlist
    GROUP BY ALL
),
pairs AS (
    SELECT l.*, e.keywords, e.product_category, e.product_name, e.copies
    FROM listing_snapshots l
    JOIN entries e USING (search_terms)
),
flagged AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(condition = 'new', false) THEN 'condition'
            WHEN coalesce(list_bool_or(list_transform(list_filter(keywords, lambda k: k IS NOT NULL),
                                                      lambda k: regexp_matches(lower(title), k))), false) THEN 'keywords'
            WHEN coalesce(shipping_free AND price < 8000, false) THEN 'shipping'
            WHEN coalesce(installments_rate = 0, false) THEN 'interest_free'
        END AS dropped_by
    FROM pairs
),
band AS (
    SELECT search_date, search_terms, keywords, product_category, product_name,
           median(price) AS band_median, stddev_samp(price) AS band_std
    FROM flagged
    WHERE dropped_by IS NULL
    GROUP BY ALL
)
SELECT f.*,
       CASE WHEN f.dropped_by IS NULL
             AND coalesce(f.price < b.band_median - 2 * b.band_std OR f.price > b.band_median + 2 * b.band_std, false)
            THEN 'outliers' ELSE f.dropped_by END AS stage,
       b.band_median, b.band_std,
       b.band_median - 2 * b.band_std AS band_lower,
       b.band_median + 2 * b.band_std AS band_upper
FROM flagged f
LEFT JOIN band b
  ON f.search_date = b.search_date AND f.search_terms = b.search_terms
 AND f.keywords IS NOT DISTINCT FROM b.keywords
 AND f.product_category IS NOT DISTINCT FROM b.product_category
 AND f.product_name IS NOT DISTINCT FROM b.product_name
