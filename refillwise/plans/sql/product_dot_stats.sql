-- uses: refill_lines
SELECT * FROM stats
