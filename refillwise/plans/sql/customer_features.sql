-- uses: refill_lines
filled AS (
    SELECT cust_no, transaction_dte, product_atc,
           coalesce(mixed_dot, 0) AS mixed_dot,
           coalesce(days_since_prev, 0) AS days_since_prev,
           coalesce(time_factor + atc_similarity_factor + product_change_factor, 0)
               AS product_switch_affinity,
           coalesce(adherence_score, 0) AS adherence_score,
           coalesce(refill_ratio, 0) AS refill_ratio,
           early_refill_flag, late_refill_flag
    FROM rem
),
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
),
base AS (
    SELECT cust_no, max(transaction_dte) AS last_order_date,
           min(transaction_dte) AS first_order_date,
           count(transaction_dte) AS frequency,
           count(DISTINCT product_atc) AS unique_products,
           avg(mixed_dot) AS avg_order_value, stddev_samp(mixed_dot) AS std_order_value,
           avg(days_since_prev) AS avg_days_between_orders,
           stddev_samp(days_since_prev) AS std_days_between_orders,
           avg(product_switch_affinity) AS avg_switch_affinity,
           stddev_samp(product_switch_affinity) AS std_switch_affinity,
           avg(adherence_score) AS mean_adherence_score,
           CAST(sum(early_refill_flag) AS BIGINT) AS total_early_refills,
           CAST(sum(late_refill_flag) AS BIGINT) AS total_late_refills,
           median(refill_ratio) AS median_refill_ratio,
           stddev_samp(refill_ratio) AS std_dev_refill_ratio
    FROM filled GROUP BY cust_no
)
SELECT b.cust_no, b.last_order_date, b.first_order_date,
       CAST(date_diff('day', b.first_order_date, b.last_order_date) AS INTEGER)
           AS customer_lifetime_days,
       b.frequency, b.unique_products, m.most_purchased_product,
       b.avg_order_value, b.std_order_value, b.avg_days_between_orders,
       b.std_days_between_orders, b.avg_switch_affinity, b.std_switch_affinity,
       a.unique_therapeutic_classes, a.total_products_bought, a.product_affinity_score,
       b.mean_adherence_score, b.total_early_refills, b.total_late_refills,
       b.median_refill_ratio, b.std_dev_refill_ratio,
       r."Improving", r."Stable", r."Declining", r.proportion_improving,
       r.proportion_stable, r.proportion_declining, r.itd_ratio, r.adherence_risk_score
FROM base b JOIN modes m USING (cust_no) JOIN aff a USING (cust_no)
JOIN risk r USING (cust_no)
