-- uses: quotes
WITH quoted AS (
    SELECT *, date_trunc('hour', arrival_ts) AS hour_start, count(*) OVER (PARTITION BY hour_start) AS total
    FROM quotes WHERE quote IS NOT NULL
), fields AS (
    SELECT *, CASE json_type(quote, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                  WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                  ELSE 'absent' END AS json_type
    FROM (SELECT *, unnest(list_distinct(json_keys(quote) || ['StockSymbol', 'LastTradePrice', 'LastTradeDateTime']))
                    AS field_name
          FROM quoted)
)
SELECT hour_start, field_name, json_type, count(*) AS n, count(*) / any_value(total) AS share,
       first(source_partition ORDER BY arrival_ts, source_partition, seq) AS first_partition,
       first(seq ORDER BY arrival_ts, source_partition, seq) AS first_seq,
       hour_start = min(hour_start) OVER (PARTITION BY field_name, json_type) AS is_new
FROM fields
GROUP BY hour_start, field_name, json_type
