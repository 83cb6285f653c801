-- uses: closes
WITH averaged AS (
    SELECT stock_symbol, trade_date,
           avg(close_price) OVER (days ROWS 4 PRECEDING) AS short_average,
           avg(close_price) OVER (days ROWS 19 PRECEDING) AS long_average
    FROM closes
    WINDOW days AS (PARTITION BY stock_symbol ORDER BY trade_date)
    QUALIFY row_number() OVER days >= 20
)
SELECT stock_symbol, trade_date, CASE WHEN short_average > long_average THEN 'up' ELSE 'down' END AS direction,
       short_average, long_average
FROM averaged
WHERE abs(short_average - long_average) > 1e-12 * long_average
QUALIFY direction <> lag(direction) OVER (PARTITION BY stock_symbol ORDER BY trade_date)
