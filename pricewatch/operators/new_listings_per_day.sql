-- Distinct and never-seen-before listings per archived search day.
WITH d AS (SELECT DISTINCT search_date, search_terms, id FROM listing_snapshots),
f AS (SELECT search_terms, id, min(search_date) AS first_day FROM d GROUP BY ALL)
SELECT d.search_date, d.search_terms, count(*) AS listings,
       count(*) FILTER (WHERE d.search_date = f.first_day) AS new_listings
FROM d JOIN f USING (search_terms, id)
GROUP BY ALL
