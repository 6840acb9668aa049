-- uses: refill_lines
SELECT b.product_segment, count(*) AS customers,
       count(*) FILTER (WHERE l.active_flag = 1) AS active_customers,
       count(*) FILTER (WHERE l.inactive_flag = 1) AS inactive_customers
FROM (SELECT DISTINCT product_segment, cust_no FROM rem) b
JOIN labels l USING (cust_no)
GROUP BY b.product_segment
