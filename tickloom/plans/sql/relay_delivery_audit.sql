SELECT payload, count(*) FILTER (was_sent) AS sent, count(*) FILTER (NOT was_sent) AS heard,
       CASE WHEN heard = 0 THEN 'lost' WHEN sent = 0 THEN 'foreign'
            WHEN heard < sent THEN 'short' ELSE 'repeated' END AS verdict,
       min(arrival_ts) AS first_seen
FROM (SELECT payload, arrival_ts, true AS was_sent FROM average_messages
      UNION ALL
      SELECT encode(payload), arrival_ts, false FROM channel_messages WHERE channel = 'average-price')
WHERE payload IS NOT NULL
GROUP BY payload
HAVING sent <> heard
