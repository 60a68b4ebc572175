-- Rows removed by the price band, with the band, from the staged pairs (view staged).
SELECT search_date, search_terms, id, price, band_median, band_std, band_lower AS lower, band_upper AS upper
FROM staged, range(copies)
WHERE stage = 'outliers'
