-- uses: refill_lines
SELECT cust_no, count(DISTINCT (product_atc, pharm_no)) AS total_products
FROM (SELECT DISTINCT cust_no, product_atc, pharm_no FROM classified)
GROUP BY cust_no
