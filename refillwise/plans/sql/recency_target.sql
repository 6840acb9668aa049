-- uses: refill_lines
SELECT cust_no, max(transaction_dte) AS last_order_date,
       CAST(date_diff('day', max(transaction_dte), DATE '2024-07-01') AS INTEGER)
           AS days_since_last_order
FROM rem GROUP BY cust_no
