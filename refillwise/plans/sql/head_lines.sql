-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte,
       row_number() OVER (ORDER BY cust_no, history_pos) AS global_pos
FROM hist WHERE pharm_no IS NOT NULL
ORDER BY cust_no, history_pos
LIMIT 10000
