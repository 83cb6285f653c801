-- uses: commands
SELECT symbol, arg_max(op, seq) = 'ADD' AS active, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts,
       count(*) AS n_commands
FROM commands
GROUP BY symbol
