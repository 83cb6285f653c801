SELECT source_partition, seq, arrival_ts, 'average-price' AS channel, payload FROM average_messages
