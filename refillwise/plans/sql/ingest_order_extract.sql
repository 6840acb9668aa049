-- Field splitting is stated with DuckDB's CSV reader over the text lines;
-- each cell is then typed only when it is exactly a valid value.
WITH body AS (
    SELECT file_name, line_no, text FROM order_extract_lines WHERE line_no > 1
),
cells AS (
    SELECT file_name, line_no,
           regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),') AS f
    FROM body
),
raw AS (
    SELECT file_name, line_no,
           list_transform(f, lambda x: CASE
               WHEN x = ',' THEN NULL
               WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 2], '""', '"')
               ELSE x[1:length(x) - 1] END) AS v
    FROM cells
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS cust_no,
       CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v[2] AS DATE) END AS transaction_dte,
       CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS pharm_no,
       CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS official_pharmacode,
       NULLIF(v[5], '') AS product_atc_who,
       NULLIF(v[6], '') AS product_atc_ephmra,
       CASE WHEN regexp_full_match(v[7], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(v[7] AS DOUBLE) END AS mixed_dot,
       CASE WHEN regexp_full_match(v[8], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(v[8] AS DOUBLE) END AS product_dot_unit_pcg,
       CASE WHEN regexp_full_match(v[9], '-?[0-9]+') THEN TRY_CAST(v[9] AS BIGINT) END AS days_since_last_order,
       NULLIF(v[10], '') AS product_segment,
       NULLIF(v[11], '') AS product_type,
       NULLIF(v[12], '') AS adr_typ,
       NULLIF(v[13], '') AS product_company,
       NULLIF(v[14], '') AS main_supplier,
       NULLIF(v[15], '') AS product_basename
FROM raw
