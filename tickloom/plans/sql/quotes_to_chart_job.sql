-- uses: subscriptions, quote_totals
WITH shown AS (
    SELECT s.symbol, s.valid_from, epoch(t.window_start) + 5 AS x, t.average AS y
    FROM subscriptions s
    LEFT JOIN quote_totals t ON t.symbol = s.symbol AND t.window_start + INTERVAL 5 SECOND >= s.valid_from
    WHERE s.close_seq IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY t.window_start DESC) <= 100
)
SELECT symbol, valid_from AS watched_since, count(x)::INT AS n_points,
       coalesce(list({'x': x, 'y': y} ORDER BY x) FILTER (x IS NOT NULL), []) AS points
FROM shown
GROUP BY symbol, valid_from
