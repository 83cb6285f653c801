WITH blocks AS (
    SELECT source_partition, block_no, min(seq) AS first_seq, max(seq) AS last_seq,
           max(arrival_ts) AS block_end, arg_min(arrival_ts, seq) AS first_arrival
    FROM (SELECT *, (row_number() OVER (PARTITION BY source_partition ORDER BY seq) - 1) // 10 AS block_no
          FROM quote_messages)
    GROUP BY source_partition, block_no
    HAVING count(*) = 10
)
SELECT source_partition, block_no, first_seq, last_seq, block_end,
       (epoch_us(block_end) - epoch_us(coalesce(lag(block_end) OVER in_order, first_arrival))) / 1e6 AS seconds
FROM blocks
WINDOW in_order AS (PARTITION BY source_partition ORDER BY block_no)
