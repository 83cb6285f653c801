-- uses: subscriptions
WITH periods AS (
    SELECT * FROM subscriptions WHERE coalesce(valid_to > valid_from, true)
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(valid_from)),
                                  max(coalesce(valid_to, valid_from)), INTERVAL 1 HOUR)) AS period_start
    FROM periods
), loads AS (
    SELECT period_start,
           sum(greatest(0, epoch_us(least(valid_to, period_start + INTERVAL 1 HOUR))
                           - epoch_us(greatest(valid_from, period_start)))) / 1e6 AS calls
    FROM hours, periods
    GROUP BY period_start
)
SELECT period_start, calls / 3600 AS mean_symbols, calls FROM loads
