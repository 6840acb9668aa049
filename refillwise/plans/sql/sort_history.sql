-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte,
       CAST(history_pos AS INTEGER) AS history_pos
FROM hist
