-- Matches of each exclusion keyword among new-condition archived listings of its search.
WITH kw AS (
    SELECT DISTINCT search_terms, keyword
    FROM (SELECT search_terms, unnest(keywords) AS keyword FROM watchlist)
    WHERE keyword IS NOT NULL
)
SELECT k.search_terms, k.keyword, count(l.search_terms) AS matched_rows
FROM kw k
LEFT JOIN listing_snapshots l
  ON l.search_terms = k.search_terms AND l.condition = 'new' AND regexp_matches(lower(l.title), k.keyword)
GROUP BY k.search_terms, k.keyword
