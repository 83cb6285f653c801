SELECT symbol, trade_time, price, arrival_ts::DATE AS arrival_date, min(arrival_ts) AS first_arrival
FROM ticks
WHERE symbol <> '' AND isfinite(price) AND trade_time IS NOT NULL
GROUP BY ALL
