-- uses: refill_lines
SELECT cust_no,
       list(transaction_dte ORDER BY history_pos) AS dates,
       list(product_atc ORDER BY history_pos) AS classes,
       list(mixed_dot ORDER BY history_pos) AS mixed_dot,
       list(days_since_prev ORDER BY history_pos) AS gaps,
       list(adherence_score ORDER BY history_pos) AS scores
FROM rem GROUP BY cust_no
