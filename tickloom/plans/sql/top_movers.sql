-- uses: closes
SELECT trade_date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, stock_symbol)::INT AS mover_rank,
       stock_symbol, close_price, daily_return
FROM closes
WHERE daily_return <> 0
QUALIFY mover_rank <= 10
