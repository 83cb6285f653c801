-- uses: priced_ticks
WITH minute_closes AS (
    SELECT symbol, trade_time, price FROM priced_ticks
    WHERE trade_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', trade_time)
                               ORDER BY trade_time DESC, arrival_ts DESC, source_partition DESC, seq DESC) = 1
)
SELECT symbol, trade_date, count(move) AS n_returns, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM (SELECT symbol, trade_time::DATE AS trade_date,
             ln(price / lag(price) OVER (PARTITION BY symbol, trade_time::DATE ORDER BY trade_time)) AS move
      FROM minute_closes)
GROUP BY symbol, trade_date
