-- uses: refill_lines
target AS (
    SELECT cust_no, date_diff('day', max(transaction_dte), DATE '2024-07-01') AS actual,
           avg(days_since_prev) AS pred
    FROM rem GROUP BY cust_no
)
SELECT avg(abs(actual - coalesce(pred, 0.0))) AS mae, count(*) AS rows
FROM target WHERE actual IS NOT NULL
