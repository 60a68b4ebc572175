-- Rows removed by each cleaning rule per search day, from the staged pairs (view staged).
SELECT search_date, search_terms,
       sum(copies) AS rows_in,
       sum(CASE WHEN stage = 'condition' THEN copies ELSE 0 END) AS dropped_condition,
       sum(CASE WHEN stage = 'keywords' THEN copies ELSE 0 END) AS dropped_keywords,
       sum(CASE WHEN stage = 'shipping' THEN copies ELSE 0 END) AS dropped_shipping,
       sum(CASE WHEN stage = 'interest_free' THEN copies ELSE 0 END) AS dropped_interest_free,
       sum(CASE WHEN stage = 'outliers' THEN copies ELSE 0 END) AS dropped_outliers,
       sum(CASE WHEN stage IS NULL THEN copies ELSE 0 END) AS rows_kept
FROM staged
GROUP BY search_date, search_terms
