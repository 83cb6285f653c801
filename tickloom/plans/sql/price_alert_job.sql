-- uses: priced_ticks
WITH charted AS (
    SELECT series_id, dashboard_id, symbol, max(y) AS high, min(y) AS low
    FROM (SELECT *, unnest(points).y AS y FROM saved_series)
    WHERE symbol <> '' AND isfinite(y) AND y > 0
    GROUP BY ALL
), alerts AS (
    SELECT series_id, 'above' AS side, dashboard_id, symbol, high AS level FROM charted
    UNION ALL
    SELECT series_id, 'below', dashboard_id, symbol, low FROM charted
)
SELECT series_id, side, dashboard_id, symbol, level, unnest(firing)
FROM (
    SELECT a.*,
           min({'arrival_ts': t.arrival_ts, 'source_partition': t.source_partition, 'seq': t.seq, 'price': t.price})
               FILTER (CASE a.side WHEN 'above' THEN t.price > a.level ELSE t.price < a.level END) AS firing
    FROM alerts a LEFT JOIN priced_ticks t USING (symbol)
    GROUP BY ALL
)
