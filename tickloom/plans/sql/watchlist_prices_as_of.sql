-- uses: watched
SELECT stock_symbol, trade_time, trade_price
FROM tick_history
WHERE stock_symbol IN (SELECT symbol FROM watched) AND trade_time <= TIMESTAMPTZ '2024-03-15 17:00:00+00'
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY trade_time DESC) = 1
