WITH placed AS (
    SELECT grain, time_bucket(length, arrival_ts) AS window_start, symbol, price
    FROM ticks, (VALUES ('5s', INTERVAL 5 SECOND), ('1m', INTERVAL 1 MINUTE),
                        ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 24 HOUR)) grains(grain, length)
    WHERE isfinite(price)
)
SELECT grain, window_start, grouping(symbol) = 1 AS all_symbols, symbol,
       count(*) AS n, sum(price) AS price_sum, avg(price) AS average
FROM placed
GROUP BY GROUPING SETS ((grain, window_start, symbol), (grain, window_start))
