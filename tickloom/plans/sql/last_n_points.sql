WITH averages AS (
    SELECT *, doc ->> 'symbol' AS symbol,
           try_cast(doc ->> 'timestamp' AS DOUBLE) AS x, try_cast(doc ->> 'average' AS DOUBLE) AS y
    FROM (SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text::JSON END AS doc
          FROM average_messages)
    WHERE json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(doc, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND isfinite(x) AND isfinite(y)
)
SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol ORDER BY arrival_ts DESC, source_partition DESC, seq DESC)::INT AS recency,
       source_partition, seq, x, y
FROM averages
QUALIFY recency <= 100
