-- uses: refill_lines
SELECT cust_no,
       count(DISTINCT product_atc) AS unique_therapeutic_classes,
       count(product_atc) AS total_products_bought,
       1.0 - 1.0 / NULLIF(count(DISTINCT product_atc), 0) AS product_affinity_score
FROM classified GROUP BY cust_no
