-- uses: closes
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM closes)
), dated AS (
    SELECT stock_symbol, day_no, close_price FROM closes JOIN calendar USING (trade_date)
), signals AS (
    SELECT today.*, today.close_price / earlier.close_price AS signal
    FROM (SELECT *, unnest([5, 10, 20]) AS lookback FROM dated) today
    JOIN dated earlier ON earlier.stock_symbol = today.stock_symbol AND earlier.day_no = today.day_no - lookback
), ranked AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY lookback, day_no ORDER BY signal) - 1)
                  // count(*) OVER (PARTITION BY lookback, day_no) AS decile
    FROM signals
), days AS (
    SELECT r.lookback, r.decile::INT AS decile, c.trade_date, count(*) AS holdings, max(r.signal) AS highest_signal,
           1 + avg(CASE WHEN later.close_price IS NULL THEN 0
                        ELSE greatest(-0.2::DOUBLE, least(later.close_price / r.close_price - 1, 0.2::DOUBLE))
                   END) AS growth
    FROM ranked r
    JOIN calendar c ON c.day_no = r.day_no + 1
    LEFT JOIN dated later ON later.stock_symbol = r.stock_symbol AND later.day_no = r.day_no + 1
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY lookback, decile ORDER BY trade_date) AS equity FROM days
