-- uses: subscriptions
SELECT * FROM subscriptions
