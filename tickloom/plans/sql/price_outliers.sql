-- uses: priced_ticks
WITH once AS (
    SELECT DISTINCT *, date_trunc('minute', arrival_ts) AS minute FROM priced_ticks
), medians AS (
    SELECT symbol, minute, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM once GROUP BY symbol, minute HAVING count(*) >= 5
)
SELECT source_partition, seq, symbol, arrival_ts, price, median_price, price / median_price AS price_ratio
FROM once JOIN medians USING (symbol, minute)
WHERE price_ratio > 1.1::DOUBLE OR price_ratio < 0.9::DOUBLE
