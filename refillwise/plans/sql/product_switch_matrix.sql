-- uses: refill_lines
SELECT prev_product_atc, product_atc, count(*) AS switches,
       count(DISTINCT cust_no) AS customers
FROM hist
WHERE prev_product_atc IS NOT NULL AND product_atc IS NOT NULL
  AND prev_product_atc <> product_atc
GROUP BY prev_product_atc, product_atc
