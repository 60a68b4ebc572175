-- price_analysis with identical rows kept once.
SELECT DISTINCT * FROM price_analysis
