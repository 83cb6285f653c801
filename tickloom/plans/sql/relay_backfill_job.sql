SELECT source_partition, seq, arrival_ts, 'average-price' AS channel, payload
FROM average_messages
LEFT JOIN (SELECT encode(payload) AS payload, count(*) AS heard
           FROM channel_messages WHERE channel = 'average-price' GROUP BY ALL) USING (payload)
WHERE payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrival_ts, source_partition, seq) > coalesce(heard, 0)
