-- uses: priced_ticks
WITH holds AS (
    SELECT symbol, price, epoch_us(arrival_ts) AS start_us,
           least(start_us + 5000000,
                 epoch_us(lead(arrival_ts) OVER (
                     PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq))) AS end_us
    FROM priced_ticks
), pieces AS (
    SELECT *, least(end_us, minute_us + 60000000) - greatest(start_us, minute_us) AS held
    FROM (SELECT *, (start_us // 60000000 + unnest([0, 1])) * 60000000 AS minute_us FROM holds)
)
SELECT symbol, make_timestamptz(minute_us) AS minute_start, sum(held)::BIGINT AS held_us,
       sum(held * price) / sum(held) AS weighted_average
FROM pieces
WHERE held > 0
GROUP BY symbol, minute_us
