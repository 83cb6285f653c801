-- uses: quotes
WITH marked AS (
    SELECT symbol, arrival_ts, source_partition, seq, provider_id, exchange_name,
           provider_id IS DISTINCT FROM lag(provider_id) OVER arrivals
               OR exchange_name IS DISTINCT FROM lag(exchange_name) OVER arrivals AS is_change
    FROM quotes
    WHERE symbol <> '' AND provider_id <> ''
    WINDOW arrivals AS (PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (
                  PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq) AS version_no
    FROM marked
)
SELECT symbol, version_no, provider_id, exchange_name, min(arrival_ts) AS valid_from,
       lead(min(arrival_ts)) OVER (PARTITION BY symbol ORDER BY version_no) AS valid_to, count(*) AS messages
FROM numbered
GROUP BY symbol, version_no, provider_id, exchange_name
