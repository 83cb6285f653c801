WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq) AS place,
           place - row_number() OVER (
               PARTITION BY symbol, price, trade_time ORDER BY arrival_ts, source_partition, seq) AS run
    FROM (SELECT DISTINCT * FROM ticks WHERE symbol <> '' AND isfinite(price) AND trade_time IS NOT NULL)
)
SELECT symbol, arg_min(source_partition, place) AS first_partition, arg_min(seq, place) AS first_seq,
       price, trade_time, count(*) AS n_ticks, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM numbered
GROUP BY symbol, price, trade_time, run
HAVING count(*) >= 10
