-- Fetches whose payload holds no usable series.
WITH p AS (
    SELECT symbol, fetched_at, json_valid(payload) AS valid,
           CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS doc
    FROM daily_series
)
SELECT DISTINCT symbol, fetched_at,
       CASE WHEN NOT valid THEN 'invalid_json'
            WHEN json_exists(doc, '$.Note') THEN 'note'
            WHEN json_exists(doc, '$."Error Message"') THEN 'error'
            ELSE 'no_series' END AS reason,
       CASE WHEN NOT valid THEN NULL
            WHEN json_exists(doc, '$.Note') THEN doc->>'$.Note'
            WHEN json_exists(doc, '$."Error Message"') THEN doc->>'$."Error Message"' END AS message
FROM p
WHERE NOT (valid AND coalesce(json_type(doc, '$."Time Series (Daily)"') = 'OBJECT', false))
