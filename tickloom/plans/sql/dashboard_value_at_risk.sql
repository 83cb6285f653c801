-- uses: moves
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY dashboard_id) AS n_symbols
    FROM (SELECT DISTINCT dashboard_id, symbol FROM saved_series
          WHERE symbol <> '' AND symbol IN (SELECT stock_symbol FROM moves))
), scenarios AS (
    SELECT dashboard_id, n_symbols, 1 + sum(move) / n_symbols AS outcome,
           count(*) OVER (PARTITION BY dashboard_id) AS n_days
    FROM held JOIN moves ON stock_symbol = symbol
    GROUP BY dashboard_id, n_symbols, trade_date
)
SELECT dashboard_id, n_symbols, n_days,
       min(outcome) AS worst_ratio, max(outcome) AS var_ratio, avg(outcome) AS shortfall_ratio
FROM (SELECT * FROM scenarios
      QUALIFY row_number() OVER (PARTITION BY dashboard_id ORDER BY outcome) <= ceil(n_days / 20))
GROUP BY ALL
