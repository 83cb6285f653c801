-- uses: stored_quotes
SELECT * FROM stored_quotes
