-- uses: quotes
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       count(*) AS n, sum(price) AS price_sum, avg(price) AS average
FROM quotes
WHERE price IS NOT NULL
GROUP BY ALL
