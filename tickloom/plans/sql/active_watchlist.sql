-- uses: subscriptions
SELECT symbol, valid_from AS watched_since, count(*) OVER (PARTITION BY symbol) AS times_opened
FROM subscriptions
QUALIFY close_seq IS NULL
