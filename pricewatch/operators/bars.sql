-- Every typed version of every daily bar in the counted payloads (one row per symbol, fetch, day).
WITH q AS (
    SELECT DISTINCT symbol, fetched_at, payload,
           CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS doc
    FROM daily_series
), p AS (
    SELECT symbol, fetched_at, payload FROM q
    WHERE json_valid(payload) AND coalesce(json_type(doc, '$."Time Series (Daily)"') = 'OBJECT', false)
), d AS (
    SELECT symbol, fetched_at, payload, unnest(json_keys(payload, '$."Time Series (Daily)"')) AS day FROM p
), f AS (
    SELECT symbol, fetched_at, TRY_CAST(day AS DATE) AS bar_date,
           json_extract(payload, '$."Time Series (Daily)"."' || day || '"') AS v
    FROM d
)
SELECT symbol, fetched_at, bar_date,
       CASE WHEN regexp_full_match(v->>'1. open', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'1. open' AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(v->>'2. high', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'2. high' AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(v->>'3. low', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'3. low' AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(v->>'4. close', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'4. close' AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(v->>'5. adjusted close', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'5. adjusted close' AS DOUBLE) END AS adj_close,
       CASE WHEN regexp_full_match(v->>'6. volume', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             AND CAST(v->>'6. volume' AS DECIMAL(38,6)) = floor(CAST(v->>'6. volume' AS DECIMAL(38,6)))
            THEN CAST(CAST(v->>'6. volume' AS DECIMAL(38,6)) AS BIGINT) END AS volume,
       CASE WHEN regexp_full_match(v->>'7. dividend amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'7. dividend amount' AS DOUBLE) END AS dividend_amount,
       CASE WHEN regexp_full_match(v->>'8. split coefficient', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(v->>'8. split coefficient' AS DOUBLE) END AS split_coef
FROM f
WHERE bar_date IS NOT NULL
