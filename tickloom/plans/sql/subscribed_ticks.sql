-- uses: watched_ticks
SELECT source_partition, seq, arrival_ts, symbol, price, trade_time FROM watched_ticks
