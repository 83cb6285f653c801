-- uses: subscriptions
WITH periods AS (
    SELECT symbol, open_seq, epoch_us(valid_from) AS start_us,
           greatest(start_us, epoch_us(coalesce(
               valid_to, (SELECT max(arrival_ts) + INTERVAL 1 SECOND FROM ticks)))) AS end_us
    FROM subscriptions
), arrivals AS (
    SELECT p.*, t.at_us, t.at_us - lag(t.at_us, 1, start_us) OVER (PARTITION BY open_seq ORDER BY t.at_us) AS gap
    FROM periods p
    LEFT JOIN (SELECT DISTINCT symbol, source_partition, seq, epoch_us(arrival_ts) AS at_us FROM ticks) t
           ON t.symbol = p.symbol AND t.at_us >= p.start_us AND t.at_us < p.end_us
)
SELECT symbol, open_seq, end_us - start_us AS duration_us, count(at_us) AS n_ticks,
       count(DISTINCT at_us // 1000000) AS covered_seconds,
       greatest(max(gap), end_us - coalesce(max(at_us), start_us)) AS longest_silence_us
FROM arrivals
GROUP BY symbol, open_seq, start_us, end_us
