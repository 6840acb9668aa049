-- Supplied days are listed one by one, then equal neighbours are put together.
WITH current AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY ord_no, ord_line_no ORDER BY extract_ts DESC) = 1
),
supplied AS (
    SELECT DISTINCT cust_no, substring(product_atc_ephmra, 1, 6) AS product_atc,
           CAST(transaction_dte AS DATE)
               + CAST(unnest(range(0, CAST(ceil(least(mixed_dot, 5000)) AS BIGINT))) AS INTEGER) AS d
    FROM current
    WHERE cust_no IS NOT NULL AND product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL
      AND transaction_dte < DATE '2024-07-01' AND mixed_dot > 0 AND isfinite(mixed_dot)
),
day AS (
    SELECT cust_no, d, list(product_atc ORDER BY product_atc) AS product_atcs
    FROM supplied WHERE d < DATE '2024-07-01' GROUP BY cust_no, d
),
run AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY cust_no, product_atcs ORDER BY d) AS INTEGER)
        AS run
    FROM day
)
SELECT cust_no, min(d) AS start_date, max(d) AS end_date, product_atcs,
       len(product_atcs) AS classes
FROM run GROUP BY cust_no, product_atcs, run
