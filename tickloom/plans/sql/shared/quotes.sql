SELECT *,
       CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
            WHEN quote IS NULL THEN 'bad_envelope'
            WHEN price IS NULL THEN 'bad_price'
            WHEN coalesce(symbol, '') = '' THEN 'missing_symbol'
            WHEN trade_time IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT *,
           quote ->> 'StockSymbol' AS symbol,
           quote ->> 'LastTradePrice' AS price_text,
           quote ->> 'LastTradeDateTime' AS time_text,
           quote ->> 'Index' AS exchange_name,
           quote ->> 'ID' AS provider_id,
           CASE WHEN regexp_full_match(price_text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                     AND isfinite(try_cast(price_text AS DOUBLE))
                THEN try_cast(price_text AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z')
                THEN try_strptime(time_text, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ'])::TIMESTAMPTZ END AS trade_time
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN
                      CASE WHEN json_type(text) = 'ARRAY' AND json_type(text, '$[0]') = 'OBJECT'
                           THEN text -> '$[0]' END END AS quote
        FROM (SELECT *, try(decode(payload)) AS text FROM quote_messages)
    )
)
