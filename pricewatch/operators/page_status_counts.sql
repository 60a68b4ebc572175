-- Landed pages per search day and HTTP status.
SELECT search_date, status, count(*) AS pages FROM search_pages GROUP BY ALL
