-- uses: refill_lines
SELECT * FROM counts
