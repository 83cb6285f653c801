SELECT hour_start, outcome, count(*) AS replies, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (SELECT DISTINCT reply_id, date_trunc('hour', round_ts) AS hour_start,
             CASE WHEN http_status IS NULL THEN 'timeout'
                  WHEN http_status = 200 THEN if(payload IS NULL, 'no_payload', 'ok')
                  WHEN http_status = 404 THEN 'unknown_symbol'
                  WHEN http_status = 429 THEN 'throttled'
                  ELSE 'error' END AS outcome
      FROM provider_replies)
GROUP BY hour_start, outcome
