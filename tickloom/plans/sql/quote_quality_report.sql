-- uses: quotes
SELECT symbol, coalesce(reason, 'ok') AS outcome, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM quotes
GROUP BY symbol, outcome
