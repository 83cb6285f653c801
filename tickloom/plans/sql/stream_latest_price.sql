-- uses: priced_ticks, prices
WITH latest AS (
    SELECT symbol, trade_time, price FROM priced_ticks
    WHERE trade_time <= arrival_ts
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY trade_time DESC, arrival_ts DESC, source_partition DESC, seq DESC) = 1
)
SELECT symbol, l.trade_time, l.price, arg_max(p.price, p.trade_time) AS previous_close,
       l.price / previous_close AS price_ratio
FROM latest l LEFT JOIN prices p ON p.stock_symbol = l.symbol AND p.trade_time::DATE < l.trade_time::DATE
GROUP BY symbol, l.trade_time, l.price
