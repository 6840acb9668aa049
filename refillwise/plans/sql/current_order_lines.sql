SELECT ord_no, ord_line_no, max(extract_ts) AS extract_ts,
       arg_max_null(cust_no, extract_ts) AS cust_no,
       arg_max_null(transaction_dte, extract_ts) AS transaction_dte,
       arg_max_null(pharm_no, extract_ts) AS pharm_no,
       arg_max_null(mixed_dot, extract_ts) AS mixed_dot,
       arg_min_null(mixed_dot, extract_ts) AS first_mixed_dot,
       count(DISTINCT extract_ts) AS versions, count(*) AS exported_rows
FROM order_lines GROUP BY ord_no, ord_line_no
