-- uses: priced_ticks
SELECT source_partition, seq, symbol, arrival_ts, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq) AS previous_price,
       price / previous_price AS price_ratio
FROM (SELECT DISTINCT * FROM priced_ticks)
QUALIFY price_ratio >= 1.05::DOUBLE OR price_ratio <= 0.95::DOUBLE
