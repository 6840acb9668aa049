-- uses: refill_lines
SELECT * FROM report
