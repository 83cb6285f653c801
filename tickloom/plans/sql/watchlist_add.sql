-- uses: watched
SELECT symbol, symbol NOT IN (FROM watched) AS is_new
FROM (SELECT symbol FROM watched UNION SELECT symbol FROM saved_series WHERE symbol <> '')
