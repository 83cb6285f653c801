-- uses: prices
WITH deepest AS (
    SELECT stock_symbol, 1 - price / peak AS drawdown, peak AS peak_price, trade_time AS trough_time
    FROM (SELECT *, max(price) OVER (PARTITION BY stock_symbol ORDER BY trade_time) AS peak FROM prices)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY drawdown DESC, trade_time) = 1
)
SELECT stock_symbol, drawdown, peak_price, min(trade_time) FILTER (price = peak_price) AS peak_time, trough_time,
       min(trade_time) FILTER (drawdown > 0 AND trade_time > trough_time AND price >= peak_price) AS recovery_time
FROM deepest JOIN prices USING (stock_symbol)
GROUP BY stock_symbol, drawdown, peak_price, trough_time
