WITH seg AS (
    SELECT * FROM order_lines WHERE product_segment = '140:Diabetes'
)
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, product_type
FROM seg
WHERE cust_no IS NULL
   OR cust_no NOT IN (SELECT cust_no FROM seg
                      WHERE product_type = 'OTC' AND cust_no IS NOT NULL)
