WITH marked AS (
    SELECT *, coalesce(arrival_ts > lag(arrival_ts) OVER (PARTITION BY symbol ORDER BY arrival_ts)
                                    + INTERVAL 30 SECOND, true) AS is_start
    FROM ticks WHERE symbol <> ''
)
SELECT symbol, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS n,
       avg(price) FILTER (isfinite(price)) AS average
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY symbol ORDER BY arrival_ts) AS session FROM marked)
GROUP BY symbol, session
