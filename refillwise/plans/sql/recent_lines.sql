-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, pharm_no, product_atc
FROM rem WHERE transaction_dte >= (SELECT cutoff_dte FROM cutoff)
