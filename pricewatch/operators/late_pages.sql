-- Landings that arrived on a later UTC day than their search day.
SELECT DISTINCT search_date, search_terms, "offset", landed_at, status,
       CAST(datediff('day', search_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM search_pages WHERE CAST(landed_at AS DATE) > search_date
