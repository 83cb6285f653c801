-- uses: moves
WITH RECURSIVE units AS (
    SELECT stock_symbol, trade_date, move / sqrt(sum(move * move) OVER symbol) AS entry
    FROM moves
    WINDOW symbol AS (PARTITION BY stock_symbol)
    QUALIFY count(*) OVER symbol >= 20 AND max(abs(move)) OVER symbol > 0
), links AS (
    SELECT a.stock_symbol, b.stock_symbol AS other
    FROM units a JOIN units b ON a.trade_date = b.trade_date AND a.stock_symbol <> b.stock_symbol
    GROUP BY ALL
    HAVING sum(a.entry * b.entry) >= 0.8
), reach(stock_symbol, other) AS (
    SELECT stock_symbol, stock_symbol FROM units
    UNION
    SELECT r.stock_symbol, l.other FROM reach r JOIN links l ON l.stock_symbol = r.other
)
SELECT stock_symbol, (SELECT count(*) FROM links l WHERE l.stock_symbol = r.stock_symbol) AS links,
       min(other) AS group_symbol, count(*) AS group_size
FROM reach r
GROUP BY stock_symbol
