-- uses: points
SELECT seq, symbol, x, y, strftime(to_timestamp(floor(x) % 86400), '%H:%M:%S') AS label FROM points
