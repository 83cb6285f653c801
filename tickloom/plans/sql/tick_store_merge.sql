-- uses: stored_quotes
SELECT stock_symbol, trade_time, coalesce(q.trade_price, h.trade_price) AS trade_price,
       CASE WHEN h.stock_symbol IS NULL THEN 'inserted'
            WHEN q.stock_symbol IS NULL THEN 'kept'
            WHEN q.trade_price = h.trade_price THEN 'same'
            ELSE 'updated' END AS outcome
FROM tick_history h FULL JOIN stored_quotes q USING (stock_symbol, trade_time)
