-- uses: quotes
SELECT source_partition, seq, arrival_ts, reason, price IS NULL AS blocks_average, payload
FROM quotes
WHERE reason IS NOT NULL
