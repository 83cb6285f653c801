SELECT date_trunc('hour', arrival_ts) AS hour_start, source_partition, count(*) AS messages,
       min(seq) AS first_seq, max(seq) AS last_seq, count(*) - count(payload) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM quote_messages
GROUP BY ALL
