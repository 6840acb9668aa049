-- uses: refill_lines
SELECT * FROM labels
