-- uses: subscriptions
SELECT * FROM ticks t
WHERE EXISTS (SELECT 1 FROM subscriptions s
              WHERE s.symbol = t.symbol AND s.valid_from <= t.arrival_ts
                AND t.arrival_ts < coalesce(s.valid_to, 'infinity'))
