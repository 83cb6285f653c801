SELECT symbol, window_start, count(*) FILTER (NOT is_late) AS n, avg(price) FILTER (NOT is_late) AS average,
       count(*) FILTER (is_late) AS n_late
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, trade_time) AS window_start,
             arrival_ts >= window_start + INTERVAL 15 SECOND AS is_late
      FROM ticks WHERE isfinite(price) AND trade_time IS NOT NULL)
GROUP BY symbol, window_start
