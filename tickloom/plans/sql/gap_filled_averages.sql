WITH windows AS (
    SELECT symbol, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start, count(*) AS n, avg(price) AS average
    FROM ticks WHERE symbol <> '' AND isfinite(price) GROUP BY ALL
), gaps AS (
    SELECT *, (epoch_us(lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start))
               - epoch_us(window_start)) // 5000000 - 1 AS empty_windows
    FROM windows
)
SELECT symbol, window_start, n, average, false AS is_filled FROM windows
UNION ALL
SELECT symbol, window_start + to_seconds(5 * unnest(range(1, empty_windows + 1))), 0, average, true
FROM gaps
WHERE empty_windows BETWEEN 1 AND 12
