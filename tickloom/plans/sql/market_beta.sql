-- uses: moves
SELECT stock_symbol, count(*) AS n_days,
       CASE WHEN min(market) = max(market) THEN NULL
            WHEN min(move) = max(move) THEN 0
            ELSE covar_pop(move, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(move) < max(move) THEN corr(move, market) END AS correlation
FROM (SELECT *, avg(move) OVER (PARTITION BY trade_date) AS market FROM moves)
GROUP BY stock_symbol
HAVING count(*) >= 20
