-- uses: repaired
SELECT * FROM repaired
