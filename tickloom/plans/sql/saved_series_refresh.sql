-- uses: points
WITH fresh AS (
    SELECT symbol, list({'x': x, 'y': y} ORDER BY seq) AS added FROM points GROUP BY symbol
), joined AS (
    SELECT *, list_concat(coalesce(s.points, []), coalesce(added, [])) AS every
    FROM saved_series s LEFT JOIN fresh USING (symbol)
)
SELECT series_id, dashboard_id, symbol, least(len(every), 100)::INT AS n_points,
       least(coalesce(len(added), 0), 100)::INT AS n_new, every[greatest(len(every) - 99, 1):] AS points
FROM joined
