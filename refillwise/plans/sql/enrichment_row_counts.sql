WITH a AS (
    SELECT o.* FROM order_lines o JOIN articles a ON o.official_pharmacode = a.PHARMACODE
), m AS (
    SELECT o.* FROM order_lines o JOIN articles a ON o.official_pharmacode = a.PHARMACODE
    LEFT JOIN molecules m ON m.ART_ANR = a.ART_ANR
)
SELECT 1 AS step_no, 'input' AS step, (SELECT count(*) FROM order_lines) AS rows
UNION ALL SELECT 2, 'articles_joined', (SELECT count(*) FROM a)
UNION ALL SELECT 3, 'molecules_joined', (SELECT count(*) FROM m)
UNION ALL SELECT 4, 'classified', (SELECT count(*) FROM m
    WHERE product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL)
UNION ALL SELECT 5, 'customer_known', (SELECT count(*) FROM m
    WHERE product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL
      AND cust_no IS NOT NULL)
UNION ALL SELECT 6, 'product_known', (SELECT count(*) FROM m
    WHERE product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL
      AND cust_no IS NOT NULL AND pharm_no IS NOT NULL)
