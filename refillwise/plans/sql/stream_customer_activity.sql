SELECT cust_no, count(*) AS lines, max(transaction_dte) AS last_order_date,
       max(extract_ts) AS last_extract_ts
FROM order_lines WHERE cust_no IS NOT NULL
GROUP BY cust_no
