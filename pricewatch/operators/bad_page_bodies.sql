-- Status-200 landings whose body cannot be used.
WITH b AS (
    SELECT search_date, search_terms, "offset", landed_at, json_valid(body) AS valid,
           CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc
    FROM search_pages WHERE status = 200
)
SELECT DISTINCT search_date, search_terms, "offset", landed_at,
       CASE WHEN NOT valid THEN 'invalid_json'
            WHEN coalesce(json_type(doc, '$.paging') <> 'OBJECT', true) THEN 'no_paging'
            ELSE 'no_results' END AS reason
FROM b
WHERE NOT (valid AND coalesce(json_type(doc, '$.paging') = 'OBJECT', false)
           AND coalesce(json_type(doc, '$.results') = 'ARRAY', false))
