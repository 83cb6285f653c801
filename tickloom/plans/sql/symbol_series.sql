-- uses: points, watched
SELECT symbol, page_no, count(seq)::INT AS n_points,
       coalesce(list({'x': x, 'y': y} ORDER BY seq) FILTER (seq IS NOT NULL), []) AS points
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1) // 100 AS page_no
      FROM watched LEFT JOIN points USING (symbol))
GROUP BY symbol, page_no
