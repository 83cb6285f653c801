SELECT seq, arrival_ts, doc ->> 'symbol' AS symbol,
       try_cast(doc ->> 'timestamp' AS DOUBLE) AS x, try_cast(doc ->> 'average' AS DOUBLE) AS y
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
      FROM channel_messages WHERE channel = 'average-price')
WHERE json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(doc, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(x) AND isfinite(y)
