-- uses: subscriptions
SELECT symbol, round_ts, min(reply_id) AS reply_id, encode(arg_min(payload, reply_id)) AS payload
FROM provider_replies r
WHERE http_status = 200 AND payload IS NOT NULL
  AND EXISTS (SELECT 1 FROM subscriptions s
              WHERE s.symbol = r.symbol AND s.valid_from <= r.round_ts
                AND r.round_ts < coalesce(s.valid_to, 'infinity'))
GROUP BY symbol, round_ts
