-- uses: closes
SELECT stock_symbol, count(*) AS n_days, exp(regr_intercept(level, t)) AS start_price,
       exp(regr_slope(level, t)) AS daily_growth,
       exp(regr_intercept(level, t) + regr_slope(level, t) * (max(t) + 7)) AS projected_price
FROM (SELECT stock_symbol, ln(close_price) AS level, trade_date - min(trade_date) OVER (PARTITION BY stock_symbol) AS t
      FROM closes)
GROUP BY stock_symbol
HAVING count(*) >= 10
