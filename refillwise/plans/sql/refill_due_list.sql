-- Supply is followed order by order: each starts when the one before has run out.
WITH current AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY ord_no, ord_line_no ORDER BY extract_ts DESC) = 1
),
supply AS (
    SELECT cust_no, substring(product_atc_ephmra, 1, 6) AS product_atc,
           CAST(transaction_dte AS DATE) AS d, CAST(ceil(mixed_dot) AS BIGINT) AS days
    FROM current
    WHERE cust_no IS NOT NULL AND product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL
      AND transaction_dte < DATE '2024-07-01' AND mixed_dot > 0 AND isfinite(mixed_dot)
),
therapy AS (
    SELECT cust_no, product_atc, max(d) AS last_order_date, count(DISTINCT d) AS order_days,
           list({'d': d - DATE '2024-07-01', 'days': days} ORDER BY d) AS orders
    FROM supply GROUP BY cust_no, product_atc
),
followed AS (
    SELECT *, list_reduce(orders, lambda a, b: {'d': greatest(a.d + a.days, b.d), 'days': b.days})
        AS final
    FROM therapy
)
SELECT cust_no, product_atc, last_order_date, order_days, final.d + final.days AS days_left
FROM followed WHERE final.d + final.days >= -180
