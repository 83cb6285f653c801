-- uses: subscriptions, priced_ticks
WITH known AS (
    SELECT symbol, arrival_ts, price FROM priced_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, arrival_ts ORDER BY source_partition DESC, seq DESC) = 1
)
SELECT s.symbol, open_seq, close_seq IS NULL AS is_open, opening.price AS entry_price,
       closing.price AS exit_price, closing.price / opening.price AS price_ratio
FROM (SELECT *, coalesce(valid_to, '9999-01-01') AS exit_ts FROM subscriptions) s
ASOF LEFT JOIN known opening ON opening.symbol = s.symbol AND s.valid_from >= opening.arrival_ts
ASOF LEFT JOIN known closing ON closing.symbol = s.symbol AND s.exit_ts >= closing.arrival_ts
