-- uses: points, watched
SELECT seq, symbol, x, y FROM points WHERE symbol IN (FROM watched)
