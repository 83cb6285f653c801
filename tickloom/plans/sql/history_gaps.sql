-- uses: closes
WITH steps AS (
    SELECT stock_symbol, lag(trade_date) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS left_off,
           trade_date AS resumed
    FROM closes
)
SELECT stock_symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*)::INT AS n_days
FROM steps JOIN (SELECT DISTINCT trade_date FROM closes) ON trade_date > left_off AND trade_date < resumed
GROUP BY stock_symbol, resumed
