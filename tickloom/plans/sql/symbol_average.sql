-- uses: quote_totals
SELECT symbol, window_start, n, price_sum, average FROM quote_totals
