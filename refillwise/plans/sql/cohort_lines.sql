SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, adr_typ
FROM order_lines
WHERE transaction_dte >= DATE '2022-01-01' AND adr_typ = 'PRIV'
