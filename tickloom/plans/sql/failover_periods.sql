-- uses: merged_feeds
WITH placed AS (
    SELECT *, row_number() OVER w AS place, sum((feed = 'primary')::INT) OVER w AS quotes_so_far,
           lag(arrival_ts) OVER w AS time_before, lag(price) OVER w AS price_before,
           lead(arrival_ts) OVER w AS time_after, lead(price) OVER w AS price_after
    FROM merged_feeds
    WINDOW w AS (PARTITION BY symbol ORDER BY arrival_ts, source_partition, seq)
)
SELECT symbol, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS n_ticks,
       first(price ORDER BY place) AS first_price, last(price ORDER BY place) AS last_price,
       first(time_before ORDER BY place) AS lost_at, first(price_before ORDER BY place) AS lost_price,
       last(time_after ORDER BY place) AS resumed_at, last(price_after ORDER BY place) AS resumed_price
FROM placed WHERE feed = 'backup'
GROUP BY symbol, quotes_so_far
