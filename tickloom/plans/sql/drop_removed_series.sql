-- uses: commands
SELECT series_id, dashboard_id, symbol, points
FROM saved_series
ANTI JOIN (SELECT symbol FROM commands GROUP BY symbol HAVING arg_max(op, seq) = 'REMOVE') USING (symbol)
