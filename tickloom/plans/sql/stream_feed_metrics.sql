-- uses: quotes
SELECT date_trunc('minute', arrival_ts) AS minute_start, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(price) AS accepted, count(*) - count(price) AS rejected,
       count(DISTINCT symbol) FILTER (price IS NOT NULL AND symbol <> '') AS symbols, avg(price) AS average
FROM quotes
GROUP BY minute_start
