SELECT * FROM ticks WHERE symbol <> '' AND isfinite(price) AND price > 0
