WITH sent AS (
    SELECT payload, min(arrival_ts) AS sent_ts FROM average_messages WHERE payload IS NOT NULL GROUP BY ALL
), heard AS (
    SELECT encode(payload) AS payload, min(arrival_ts) AS heard_ts
    FROM channel_messages WHERE channel = 'average-price' GROUP BY ALL
)
SELECT date_trunc('hour', sent_ts) AS hour_start, count(*) AS payloads, count(delay) AS delivered,
       count(*) FILTER (delay > 5000000) AS slow, avg(delay) / 1e6 AS mean_seconds, max(delay) / 1e6 AS max_seconds
FROM (SELECT sent_ts, epoch_us(heard_ts) - epoch_us(sent_ts) AS delay FROM sent LEFT JOIN heard USING (payload))
GROUP BY hour_start
