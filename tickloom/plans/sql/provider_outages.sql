WITH polls AS (
    SELECT symbol, round_ts, count(*) FILTER (http_status = 200 AND payload IS NOT NULL) > 0 AS is_ok,
           count(DISTINCT reply_id) AS replies
    FROM provider_replies WHERE symbol IS NOT NULL GROUP BY symbol, round_ts
), marked AS (
    SELECT *, coalesce(lag(is_ok) OVER in_order
                       OR round_ts > lag(round_ts) OVER in_order + INTERVAL 1 SECOND, true) AS is_start
    FROM polls
    WINDOW in_order AS (PARTITION BY symbol ORDER BY round_ts)
), outages AS (
    SELECT symbol, min(round_ts) AS first_round, max(round_ts) AS last_round,
           count(*) AS rounds, sum(replies)::BIGINT AS replies
    FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY symbol ORDER BY round_ts) AS run FROM marked)
    WHERE NOT is_ok
    GROUP BY symbol, run
)
SELECT *, (SELECT min(round_ts) FROM polls p
           WHERE p.symbol = o.symbol AND is_ok AND round_ts > last_round) AS recovered_ts
FROM outages o
