SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, product_segment
FROM order_lines
WHERE product_segment = '140:Diabetes'
