SELECT symbol, time_bucket(INTERVAL 5 SECOND, arrival_ts) + to_seconds(5 * ahead) AS window_end,
       count(*) AS n, avg(price) AS average, min(price) AS low_price, max(price) AS high_price
FROM ticks, range(1, 13) windows(ahead)
WHERE isfinite(price)
GROUP BY ALL
