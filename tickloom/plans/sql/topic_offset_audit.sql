WITH delivered AS (
    SELECT 'quote_messages' AS topic, source_partition, seq, arrival_ts FROM quote_messages
    UNION ALL SELECT 'ticks', source_partition, seq, arrival_ts FROM ticks
    UNION ALL SELECT 'average_messages', source_partition, seq, arrival_ts FROM average_messages
), steps AS (
    SELECT *, seq - lag(seq) OVER offsets - 1 AS hole, arrival_ts < lag(arrival_ts) OVER offsets AS is_back
    FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL)
    WINDOW offsets AS (PARTITION BY topic, source_partition ORDER BY seq)
)
SELECT topic, source_partition, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
       min(seq) AS first_seq, max(seq) AS last_seq, max(seq) - min(seq) + 1 - count(*) AS missing,
       coalesce(max(hole), 0) AS largest_hole, count(*) FILTER (is_back) AS steps_back
FROM steps
GROUP BY topic, source_partition
