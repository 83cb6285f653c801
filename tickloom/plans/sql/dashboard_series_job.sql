-- uses: subscriptions, points
WITH shown AS (
    SELECT s.symbol, s.valid_from, p.seq, p.x, p.y
    FROM subscriptions s LEFT JOIN points p ON p.symbol = s.symbol AND p.arrival_ts >= s.valid_from
    WHERE s.close_seq IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY p.seq DESC) <= 100
)
SELECT symbol, valid_from AS watched_since, count(seq)::INT AS n_points,
       coalesce(list({'x': x, 'y': y} ORDER BY seq) FILTER (seq IS NOT NULL), []) AS points
FROM shown
GROUP BY symbol, valid_from
