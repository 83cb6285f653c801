-- uses: stored_quotes, quote_totals
WITH stored AS (
    SELECT stock_symbol AS symbol, count(*) AS stored_rows, max(trade_time) AS last_trade_time,
           arg_max(trade_price, trade_time) AS last_price
    FROM stored_quotes GROUP BY ALL
), published AS (
    SELECT symbol, count(*) AS n_averages, max(average) AS max_average FROM quote_totals GROUP BY ALL
)
SELECT symbol, coalesce(stored_rows, 0) AS stored_rows, last_trade_time, last_price, n_averages, max_average
FROM published LEFT JOIN stored USING (symbol)
