SELECT cust_no, ord_no, ord_line_no, extract_ts, days_since_last_order,
       CASE WHEN days_since_last_order <= 180 THEN 1 ELSE 0 END AS active_flag,
       CASE WHEN days_since_last_order > 365 THEN 1 ELSE 0 END AS inactive_flag
FROM order_lines
