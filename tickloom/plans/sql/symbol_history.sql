-- uses: watched
SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY trade_time) AS tick_no
FROM tick_history
WHERE trade_time >= '2024-03-11' AND trade_time < '2024-03-27' AND stock_symbol IN (FROM watched)
