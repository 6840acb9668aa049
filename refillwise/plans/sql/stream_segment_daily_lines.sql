SELECT product_segment, transaction_dte, count(*) AS lines,
       count(DISTINCT cust_no) AS customers, sum(mixed_dot) AS mixed_dot
FROM order_lines
WHERE transaction_dte IS NOT NULL
GROUP BY product_segment, transaction_dte
