-- uses: commands
SELECT symbol FROM commands GROUP BY symbol HAVING arg_max(op, seq) = 'ADD'
