-- uses: moves
SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (move > 0) AS advancers,
       count(*) FILTER (move < 0) AS decliners, avg(move) AS mean_return,
       100 * product(1 + avg(move)) OVER (ORDER BY trade_date) AS index_level
FROM moves
GROUP BY trade_date
