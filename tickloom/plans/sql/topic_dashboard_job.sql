-- uses: subscriptions
WITH averages AS (
    SELECT arrival_ts, source_partition, seq, doc ->> 'symbol' AS symbol,
           try_cast(doc ->> 'timestamp' AS DOUBLE) AS x, try_cast(doc ->> 'average' AS DOUBLE) AS y
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
          FROM (SELECT *, try(decode(payload)) AS text FROM average_messages))
    WHERE json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(doc, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND isfinite(x) AND isfinite(y)
), standing AS (
    SELECT s.symbol, s.valid_from, a.x, a.y
    FROM subscriptions s LEFT JOIN averages a ON a.symbol = s.symbol AND a.arrival_ts >= s.valid_from
    WHERE s.close_seq IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.symbol, a.x ORDER BY a.arrival_ts DESC, a.source_partition DESC, a.seq DESC) = 1
)
SELECT symbol, valid_from AS watched_since, count(x)::INT AS n_points,
       coalesce(list({'x': x, 'y': y} ORDER BY x) FILTER (x IS NOT NULL), []) AS points
FROM (SELECT * FROM standing QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY x DESC) <= 100)
GROUP BY symbol, valid_from
