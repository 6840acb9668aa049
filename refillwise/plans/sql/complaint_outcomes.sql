WITH current AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY ord_no, ord_line_no ORDER BY extract_ts DESC) = 1
),
line AS (
    SELECT *, CAST(transaction_dte AS DATE) AS d FROM current
    WHERE cust_no IS NOT NULL AND transaction_dte IS NOT NULL
),
field AS (
    UNPIVOT (SELECT cust_no, d, ord_no, ord_line_no, CAST(COLUMNS('fault_.*') AS VARCHAR) FROM line)
    ON COLUMNS('fault_.*') INTO NAME field VALUE content
),
complaint AS (
    SELECT cust_no, d, max(content) FILTER (field LIKE 'fault_cat_%') AS fault_cat
    FROM field GROUP BY cust_no, d, ord_no, ord_line_no, regexp_extract(field, '\d+$')
),
orders AS (SELECT DISTINCT cust_no, d FROM line),
cases AS (
    SELECT cust_no, d, EXISTS (
        SELECT 1 FROM orders later WHERE later.cust_no = orders.cust_no
           AND later.d BETWEEN orders.d + 1 AND orders.d + 180) AS reordered
    FROM orders WHERE d < DATE '2024-01-03'
),
kind AS (
    SELECT DISTINCT a.cust_no, a.d, c.d IS NOT NULL AS complained, c.fault_cat, a.reordered
    FROM cases a LEFT JOIN complaint c ON c.cust_no = a.cust_no AND c.d = a.d
)
SELECT complained, fault_cat, count(*) AS cases, count_if(reordered) AS reordered_cases,
       count_if(reordered) / count(*) AS reorder_rate
FROM kind GROUP BY complained, fault_cat
