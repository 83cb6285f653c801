-- uses: quotes
SELECT symbol AS stock_symbol, trade_time, printf('%.6f', price)::DOUBLE::FLOAT AS trade_price
FROM quotes
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_time ORDER BY arrival_ts DESC, source_partition DESC, seq DESC) = 1
