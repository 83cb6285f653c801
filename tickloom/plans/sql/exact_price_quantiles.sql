-- uses: prices
SELECT stock_symbol, n, rising[(5 * n + 99) // 100] AS p05, rising[(50 * n + 99) // 100] AS p50,
       rising[(95 * n + 99) // 100] AS p95
FROM (SELECT stock_symbol, count(*) AS n, list(price ORDER BY price) AS rising FROM prices GROUP BY ALL)
