SELECT source_partition, count(*) AS traced, count(*) FILTER (behind > 0) AS overtaken, max(behind) AS most_behind
FROM (
    SELECT source_partition, max(seq) OVER (PARTITION BY source_partition ORDER BY turn) - seq AS behind
    FROM (SELECT * FROM average_messages QUALIFY count(*) OVER (PARTITION BY payload) = 1)
    JOIN (SELECT encode(payload) AS payload, min(seq) AS turn
          FROM channel_messages WHERE channel = 'average-price' GROUP BY ALL) USING (payload)
)
GROUP BY ALL
