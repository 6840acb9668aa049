-- uses: refill_lines
-- Supplied days are listed one by one and counted.
dated AS (
    SELECT DISTINCT cust_no, product_atc, CAST(transaction_dte AS DATE) AS d, mixed_dot
    FROM rem WHERE transaction_dte IS NOT NULL
),
order_day AS (SELECT DISTINCT cust_no, product_atc, d FROM dated),
marked AS (
    SELECT *, CASE WHEN d - lag(d) OVER w <= 180 THEN 0 ELSE 1 END AS starts
    FROM order_day WINDOW w AS (PARTITION BY cust_no, product_atc ORDER BY d)
),
numbered AS (
    SELECT *, CAST(sum(starts) OVER (PARTITION BY cust_no, product_atc ORDER BY d) AS INTEGER)
        AS period_no
    FROM marked
),
period AS (
    SELECT cust_no, product_atc, period_no, min(d) AS start_date, max(d) AS last_order_date,
           count(*) AS order_days
    FROM numbered GROUP BY ALL
),
supplied AS (
    SELECT DISTINCT n.cust_no, n.product_atc, n.period_no,
           unnest(range(0, CAST(ceil(least(x.mixed_dot, 5000)) AS BIGINT))) + (n.d - DATE '2000-01-01')
               AS day_no
    FROM numbered n JOIN dated x USING (cust_no, product_atc, d)
    WHERE x.mixed_dot > 0 AND isfinite(x.mixed_dot)
),
covered AS (
    SELECT p.cust_no, p.product_atc, p.period_no, count(s.day_no) AS covered_days
    FROM period p LEFT JOIN supplied s
      ON s.cust_no = p.cust_no AND s.product_atc = p.product_atc AND s.period_no = p.period_no
     AND s.day_no < p.last_order_date - DATE '2000-01-01'
    GROUP BY ALL
)
SELECT cust_no, product_atc, period_no, start_date, last_order_date, order_days, covered_days,
       covered_days / NULLIF(last_order_date - start_date, 0) AS proportion_covered,
       CASE WHEN DATE '2024-07-01' - last_order_date > 180 THEN 1 ELSE 0 END AS stopped
FROM period JOIN covered USING (cust_no, product_atc, period_no)
