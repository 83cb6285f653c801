SELECT stock_symbol, trade_time, trade_price::DOUBLE AS price
FROM tick_history
WHERE isfinite(trade_price) AND trade_price > 0
