-- uses: quote_totals
SELECT symbol, window_start, n, average, sum(n) OVER market::BIGINT AS market_n,
       sum(price_sum) OVER market / market_n AS market_average, n / market_n AS share
FROM quote_totals
WINDOW market AS (PARTITION BY window_start)
QUALIFY symbol <> ''
