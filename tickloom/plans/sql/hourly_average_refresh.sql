SELECT symbol, date_trunc('hour', trade_time) AS hour_start, count(*) AS n, sum(price) AS price_sum,
       avg(price) AS average, count(DISTINCT arrival_ts::DATE) AS loads
FROM ticks
WHERE isfinite(price) AND trade_time IS NOT NULL
GROUP BY ALL
