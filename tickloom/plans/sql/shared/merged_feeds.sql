-- uses: quotes
WITH primary_ticks AS (
    SELECT source_partition, seq, arrival_ts, symbol, price, trade_time
    FROM quotes WHERE symbol <> '' AND price IS NOT NULL
)
SELECT 'primary' AS feed, * FROM primary_ticks
UNION ALL
SELECT DISTINCT 'backup', source_partition, seq, arrival_ts, symbol, price, trade_time
FROM ticks t
WHERE symbol <> '' AND isfinite(price)
  AND NOT EXISTS (SELECT 1 FROM primary_ticks p
                  WHERE p.symbol = t.symbol
                    AND p.arrival_ts BETWEEN t.arrival_ts - INTERVAL 5 SECOND AND t.arrival_ts)
