-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, pharm_no,
       product_atc, days_since_prev, prev_median_DOT, refill_ratio,
       early_refill_flag, late_refill_flag, adherence_score
FROM rem
