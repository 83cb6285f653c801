-- uses: commands
SELECT symbol, seq AS open_seq, ts AS valid_from,
       lead(seq) OVER changes AS close_seq, lead(ts) OVER changes AS valid_to
FROM (SELECT * FROM commands QUALIFY op <> lag(op, 1, 'REMOVE') OVER (PARTITION BY symbol ORDER BY seq))
WINDOW changes AS (PARTITION BY symbol ORDER BY seq)
QUALIFY op = 'ADD'
