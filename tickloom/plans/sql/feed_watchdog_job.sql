WITH arrivals AS (
    SELECT *, lag(arrival_ts) OVER w AS earlier, lead(arrival_ts) OVER w AS later
    FROM (SELECT DISTINCT symbol, arrival_ts FROM ticks WHERE symbol <> '')
    WINDOW w AS (PARTITION BY symbol ORDER BY arrival_ts)
)
SELECT symbol, arrival_ts AS changed_at, 'live' AS status
FROM arrivals WHERE earlier IS NULL OR arrival_ts > earlier + INTERVAL 30 SECOND
UNION ALL
SELECT symbol, arrival_ts + INTERVAL 30 SECOND, 'silent'
FROM arrivals WHERE later IS NULL OR later > arrival_ts + INTERVAL 30 SECOND
