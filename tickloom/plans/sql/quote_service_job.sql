-- uses: subscriptions
WITH rounds AS (
    SELECT symbol, round_ts, arg_min(payload, reply_id) AS payload
    FROM provider_replies r
    WHERE http_status = 200 AND payload IS NOT NULL
      AND EXISTS (SELECT 1 FROM subscriptions s
                  WHERE s.symbol = r.symbol AND s.valid_from <= r.round_ts
                    AND r.round_ts < coalesce(s.valid_to, 'infinity'))
    GROUP BY symbol, round_ts
), priced AS (
    SELECT round_ts, quote ->> 'StockSymbol' AS symbol, try_cast(quote ->> 'LastTradePrice' AS DOUBLE) AS price,
           CASE WHEN regexp_full_match(quote ->> 'LastTradeDateTime', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z')
                THEN try_strptime(quote ->> 'LastTradeDateTime', ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ'])
           END AS trade_time
    FROM (SELECT round_ts, CASE WHEN json_valid(payload) THEN payload -> '$[0]' END AS quote FROM rounds)
    WHERE regexp_full_match(quote ->> 'LastTradePrice', '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
      AND isfinite(price)
), averages AS (
    SELECT symbol, epoch(time_bucket(INTERVAL 5 SECOND, round_ts)) + 5 AS x, avg(price) AS y FROM priced GROUP BY ALL
), charts AS (
    SELECT symbol, coalesce(list({'x': x, 'y': y} ORDER BY x) FILTER (x IS NOT NULL), []) AS points
    FROM (SELECT s.symbol, x, y
          FROM subscriptions s LEFT JOIN averages a ON a.symbol = s.symbol AND x >= epoch(s.valid_from)
          WHERE s.close_seq IS NULL
          QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY x DESC) <= 100)
    GROUP BY symbol
)
SELECT symbol,
       (SELECT count(*) FROM rounds WHERE rounds.symbol = added.symbol) AS published,
       (SELECT count(DISTINCT trade_time) FROM priced WHERE priced.symbol = added.symbol) AS stored_rows,
       (SELECT count(*) FROM averages WHERE averages.symbol = added.symbol) AS n_averages,
       points
FROM (SELECT DISTINCT symbol FROM subscriptions) added LEFT JOIN charts USING (symbol)
