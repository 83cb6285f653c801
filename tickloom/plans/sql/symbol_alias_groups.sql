-- uses: quotes
WITH RECURSIVE uses AS (
    SELECT DISTINCT symbol, nullif(provider_id, '') AS id FROM quotes WHERE symbol <> ''
), reach(symbol, other) AS (
    SELECT symbol, symbol FROM uses
    UNION
    SELECT r.symbol, b.symbol FROM reach r JOIN uses a ON a.symbol = r.other JOIN uses b ON b.id = a.id
)
SELECT r.symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_size, count(DISTINCT id) AS group_ids
FROM reach r JOIN uses u ON u.symbol = r.other
GROUP BY r.symbol
