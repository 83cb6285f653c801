-- uses: quotes
SELECT source_partition, seq, quote IS NOT NULL AS envelope_ok, symbol, price_text, time_text,
       exchange_name, provider_id,
       quote ->> 'LastTradeWithCurrency' AS price_with_currency,
       quote ->> 'LastTradeTime' AS clock_text,
       quote ->> 'LastTradeDateTimeLong' AS long_time_text
FROM quotes
