WITH raw AS (
    SELECT DISTINCT 'product_basename' AS "column", product_basename AS raw FROM order_lines
    UNION ALL
    SELECT DISTINCT 'mol_text', mol_text FROM molecules
)
SELECT "column", raw,
       regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(
           coalesce(raw, 'Unknown'), '^_+|_+$', '', 'g')),
           '[\x20-\x2B.]', '_', 'g'), '__+', '_'), '^_+|_+$', '', 'g') AS normalized
FROM raw
