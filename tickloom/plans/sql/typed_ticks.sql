-- uses: quotes
SELECT source_partition, seq, arrival_ts, symbol, price, trade_time FROM quotes WHERE price IS NOT NULL
