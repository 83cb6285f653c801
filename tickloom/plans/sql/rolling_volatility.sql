-- uses: closes
SELECT stock_symbol, trade_date, min(trade_date) OVER last_20 AS first_date,
       stddev_samp(ln(close_price / previous_close)) OVER last_20 * sqrt(252) AS volatility
FROM closes
WHERE previous_close IS NOT NULL
WINDOW last_20 AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS 19 PRECEDING)
QUALIFY count(*) OVER last_20 = 20
