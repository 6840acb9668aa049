-- uses: refill_lines
SELECT cust_no,
       CAST(date_diff('day', max(transaction_dte), DATE '2024-07-01') AS DOUBLE) AS predicted_days,
       CASE WHEN date_diff('day', max(transaction_dte), DATE '2024-07-01') <= 180 THEN 1 ELSE 0 END
           AS predicted_active
FROM rem GROUP BY cust_no
