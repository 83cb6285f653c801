-- uses: repaired, stored_quotes
WITH winners AS (
    SELECT symbol AS stock_symbol, trade_time, printf('%.6f', price)::DOUBLE::FLOAT AS trade_price, is_repaired
    FROM (SELECT *, false AS is_repaired FROM quotes WHERE reason IS NULL
          UNION ALL BY NAME
          SELECT *, true AS is_repaired FROM repaired WHERE symbol <> '' AND trade_time IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_time ORDER BY arrival_ts DESC, source_partition DESC, seq DESC) = 1
)
SELECT stock_symbol, trade_time, w.trade_price,
       CASE WHEN s.trade_price IS NULL THEN 'inserted'
            WHEN s.trade_price = w.trade_price THEN 'same' ELSE 'updated' END AS outcome
FROM winners w LEFT JOIN stored_quotes s USING (stock_symbol, trade_time)
WHERE is_repaired
