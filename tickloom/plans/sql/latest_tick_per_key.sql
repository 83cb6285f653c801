SELECT symbol, trade_time, price, arrival_ts, source_partition, seq,
       first_value(price) OVER arrivals AS first_price, count(*) OVER arrivals - 1 AS overwritten
FROM (SELECT DISTINCT * FROM ticks WHERE symbol <> '' AND isfinite(price) AND trade_time IS NOT NULL)
WINDOW arrivals AS (PARTITION BY symbol, trade_time ORDER BY arrival_ts, source_partition, seq)
QUALIFY lead(seq) OVER arrivals IS NULL
