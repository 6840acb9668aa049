-- uses: refill_lines
modes AS (
    SELECT cust_no, list(product_atc ORDER BY product_atc) AS most_purchased_product
    FROM (SELECT cust_no, product_atc, count(*) AS n,
                 max(count(*)) OVER (PARTITION BY cust_no) AS mx
          FROM rem GROUP BY cust_no, product_atc)
    WHERE n = mx GROUP BY cust_no
),
aff AS (
    SELECT cust_no, count(DISTINCT product_atc) AS unique_therapeutic_classes,
           count(product_atc) AS total_products_bought,
           1.0 - 1.0 / count(DISTINCT product_atc) AS product_affinity_score
    FROM classified GROUP BY cust_no
)
SELECT r.cust_no, max(transaction_dte) AS last_order_date,
       min(transaction_dte) AS first_order_date,
       count(DISTINCT product_atc) AS unique_products,
       any_value(m.most_purchased_product) AS most_purchased_product,
       avg(mixed_dot) AS avg_mixed_dot, stddev_samp(mixed_dot) AS std_mixed_dot,
       avg(days_since_prev) AS avg_days_between_orders,
       any_value(p.mean_adherence_score) AS overall_adherence_score,
       any_value(a.unique_therapeutic_classes) AS unique_therapeutic_classes,
       any_value(a.total_products_bought) AS total_products_bought,
       any_value(a.product_affinity_score) AS product_affinity_score
FROM rem r JOIN modes m USING (cust_no) JOIN report p USING (cust_no)
JOIN aff a USING (cust_no)
GROUP BY r.cust_no
