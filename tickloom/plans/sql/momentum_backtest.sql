-- uses: closes
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM closes)
), dated AS (
    SELECT stock_symbol, day_no, close_price FROM closes JOIN calendar USING (trade_date)
), held AS (
    SELECT today.*
    FROM (SELECT *, unnest([5, 10, 20]) AS lookback FROM dated) today
    JOIN dated earlier ON earlier.stock_symbol = today.stock_symbol AND earlier.day_no = today.day_no - lookback
    QUALIFY row_number() OVER (PARTITION BY lookback, today.day_no
                               ORDER BY today.close_price / earlier.close_price DESC, today.stock_symbol)
            <= ceil(count(*) OVER (PARTITION BY lookback, today.day_no) / 10)
), days AS (
    SELECT h.lookback, c.trade_date, count(*) AS holdings, count(*) - count(was.day_no) AS entries,
           1 + avg(CASE WHEN later.close_price IS NULL THEN 0
                        ELSE greatest(-0.2::DOUBLE, least(later.close_price / h.close_price - 1, 0.2::DOUBLE))
                   END) AS growth
    FROM held h
    JOIN calendar c ON c.day_no = h.day_no + 1
    LEFT JOIN dated later ON later.stock_symbol = h.stock_symbol AND later.day_no = h.day_no + 1
    LEFT JOIN held was ON was.stock_symbol = h.stock_symbol AND was.lookback = h.lookback AND was.day_no = h.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY lookback ORDER BY trade_date) AS equity FROM days
