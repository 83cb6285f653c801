-- uses: watched_ticks
SELECT symbol, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start, count(*) AS n, avg(price) AS average
FROM watched_ticks
WHERE isfinite(price)
GROUP BY ALL
