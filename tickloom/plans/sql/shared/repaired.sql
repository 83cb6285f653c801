-- uses: quotes
SELECT source_partition, seq, arrival_ts, symbol,
       try_cast(regexp_replace(price_text, '[^\d.-]', '', 'g') AS DOUBLE) AS price, trade_time, price_text
FROM quotes
WHERE reason = 'bad_price'
  AND regexp_full_match(price_text, '\s*([+-]?[$€£¥]?|[$€£¥][+-])([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?\s*')
  AND NOT regexp_matches(price_text, '€[+-]?\d{1,3}[.,]\d{3}\s*$')
  AND isfinite(try_cast(regexp_replace(price_text, '[^\d.-]', '', 'g') AS DOUBLE))
