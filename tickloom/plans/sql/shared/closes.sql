-- uses: prices
SELECT *, lag(close_price) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS previous_close,
       close_price / previous_close - 1 AS daily_return
FROM (SELECT stock_symbol, trade_time::DATE AS trade_date, arg_max(price, trade_time) AS close_price
      FROM prices GROUP BY ALL)
