-- uses: moves
WITH holdings AS (
    SELECT DISTINCT dashboard_id, symbol FROM saved_series WHERE symbol <> ''
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS dashboards
    FROM holdings a JOIN holdings b ON a.dashboard_id = b.dashboard_id AND a.symbol < b.symbol
    GROUP BY ALL
), measured AS (
    SELECT symbol_a, symbol_b, count(*) AS n_days,
           CASE WHEN count(*) >= 20 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
                THEN corr(a.move, b.move) END AS correlation
    FROM pairs
    JOIN moves a ON a.stock_symbol = symbol_a
    JOIN moves b ON b.stock_symbol = symbol_b AND b.trade_date = a.trade_date
    GROUP BY symbol_a, symbol_b
)
SELECT symbol_a, symbol_b, dashboards, coalesce(n_days, 0) AS n_days, correlation
FROM pairs LEFT JOIN measured USING (symbol_a, symbol_b)
