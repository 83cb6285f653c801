-- uses: priced_ticks
SELECT symbol, date_trunc('minute', trade_time) AS minute_start,
       first(price ORDER BY trade_time, arrival_ts, source_partition, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, arrival_ts, source_partition, seq) AS close_price, count(*) AS n
FROM priced_ticks
WHERE trade_time IS NOT NULL
GROUP BY ALL
