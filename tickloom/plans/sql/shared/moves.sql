-- uses: closes
SELECT stock_symbol, trade_date, greatest(-0.2::DOUBLE, least(daily_return, 0.2::DOUBLE)) AS move
FROM closes
WHERE daily_return IS NOT NULL
