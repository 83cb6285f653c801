-- uses: quotes, priced_ticks
WITH quoted AS (
    SELECT symbol, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS n, avg(price) AS average
    FROM quotes WHERE symbol <> '' AND price > 0 GROUP BY ALL
), ticked AS (
    SELECT symbol, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS n, avg(price) AS average
    FROM priced_ticks GROUP BY ALL
)
SELECT symbol, minute_start, coalesce(q.n, 0) AS quote_n, q.average AS quote_average,
       coalesce(t.n, 0) AS tick_n, t.average AS tick_average, q.average / t.average AS price_ratio
FROM quoted q FULL JOIN ticked t USING (symbol, minute_start)
