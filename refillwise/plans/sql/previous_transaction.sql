-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, pharm_no,
       product_atc, prev_pharm_no, prev_product_atc, prev_transaction_dte,
       days_since_prev
FROM hist2
