SELECT * FROM tick_history WHERE trade_time >= '2024-03-01'
UNION ALL
SELECT * FROM tick_history
WHERE trade_time < '2024-03-01' AND isfinite(trade_price)
QUALIFY trade_time = max(trade_time) OVER (PARTITION BY stock_symbol, date_trunc('hour', trade_time))
