-- uses: points
SELECT seq, symbol, floor(x / 300) * 300 AS bucket_start, x, y,
       count(*) OVER (PARTITION BY symbol, bucket_start) AS bucket_points
FROM points
QUALIFY 1 IN (row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY x, seq),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY x DESC, seq),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY y, seq),
              row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY y DESC, seq))
