-- Offsets each landed search day needs, from its latest usable first page.
WITH v AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc FROM search_pages WHERE status = 200
), u AS (
    SELECT * FROM v
    WHERE json_valid(body) AND coalesce(json_type(doc, '$.paging') = 'OBJECT', false)
      AND coalesce(json_type(doc, '$.results') = 'ARRAY', false)
), f AS (
    SELECT search_date, search_terms, CAST(arg_max(body, landed_at)->>'$.paging.primary_results' AS INTEGER) AS n
    FROM u WHERE "offset" = 0 GROUP BY ALL
)
SELECT search_date, search_terms, CAST(unnest(range(0, CASE WHEN n > 50 THEN (n // 50) * 50 ELSE 0 END + 1, 50)) AS INTEGER) AS "offset",
       n AS primary_results
FROM f
