-- RE2 has no Unicode word boundary: boundaries are spelled out with letter,
-- digit and underscore classes, and the legal-form deletion is repeated to
-- catch adjacent words.
WITH raw AS (
    SELECT DISTINCT 'product_company' AS "column", product_company AS raw FROM order_lines
    UNION ALL
    SELECT DISTINCT 'main_supplier', main_supplier FROM order_lines
),
step1 AS (
    SELECT "column", raw,
           regexp_replace(regexp_replace(regexp_replace(
               lower(regexp_replace(regexp_replace(coalesce(raw, 'Unknown'),
                   '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                   '(?i)(^|[^\pL\pN_])na([^\pL\pN_]|$)', '\1Unknown\2')),
               '[^\pL\pN\pM_\s&]', '', 'g'), '\s+', ' ', 'g'), '&', 'and', 'g') AS c1
    FROM raw
),
step2 AS (
    SELECT "column", raw,
        regexp_replace(regexp_replace(regexp_replace(c1,
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g') AS c2
    FROM step1
)
SELECT "column", raw,
       regexp_replace(regexp_replace(c2, '^\s+|\s+$', '', 'g'), '\s', '_', 'g') AS cleaned
FROM step2
