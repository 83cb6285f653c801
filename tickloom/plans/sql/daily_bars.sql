-- uses: closes
SELECT stock_symbol, trade_date, open_price, high_price, low_price, close_price, n, average,
       previous_close, daily_return
FROM (SELECT stock_symbol, trade_time::DATE AS trade_date, arg_min(price, trade_time) AS open_price,
             max(price) AS high_price, min(price) AS low_price, count(*) AS n, avg(price) AS average
      FROM prices GROUP BY ALL)
JOIN closes USING (stock_symbol, trade_date)
