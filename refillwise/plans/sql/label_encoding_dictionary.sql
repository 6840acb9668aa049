-- uses: refill_lines
-- Company and supplier names are cleaned and product and molecule names
-- normalised as in the reports; RE2 has no Unicode word boundary, so
-- boundaries are spelled out with letter, digit and underscore classes and
-- the legal-form deletion is repeated to catch adjacent words.
named AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(
               lower(regexp_replace(regexp_replace(coalesce(product_company, 'Unknown'),
                   '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                   '(?i)(^|[^\pL\pN_])na([^\pL\pN_]|$)', '\1Unknown\2')),
               '[^\pL\pN\pM_\s&]', '', 'g'), '\s+', ' ', 'g'), '&', 'and', 'g') AS pc1,
           regexp_replace(regexp_replace(regexp_replace(
               lower(regexp_replace(regexp_replace(coalesce(main_supplier, 'Unknown'),
                   '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                   '(?i)(^|[^\pL\pN_])na([^\pL\pN_]|$)', '\1Unknown\2')),
               '[^\pL\pN\pM_\s&]', '', 'g'), '\s+', ' ', 'g'), '&', 'and', 'g') AS ms1
    FROM rem
),
legal AS (
    SELECT *,
        regexp_replace(regexp_replace(regexp_replace(pc1,
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g') AS pc2,
        regexp_replace(regexp_replace(regexp_replace(ms1,
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g'),
            '(^|[^\pL\pN_])(ag|gmbh|sa|ltd|inc|co|corporation|llc|sarl|bv|kg|se|nv|plc|limited)([^\pL\pN_]|$)', '\1\3', 'g') AS ms2
    FROM named
),
cleaned AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(pc2, '^\s+|\s+$', '', 'g'), '\s', '_', 'g') AS product_company,
        regexp_replace(regexp_replace(ms2, '^\s+|\s+$', '', 'g'), '\s', '_', 'g') AS main_supplier,
        regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(
            coalesce(product_basename, 'Unknown'), '^_+|_+$', '', 'g')),
            '[\x20-\x2B.]', '_', 'g'), '__+', '_'), '^_+|_+$', '', 'g') AS product_basename,
        regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(
            coalesce(mol_text, 'Unknown'), '^_+|_+$', '', 'g')),
            '[\x20-\x2B.]', '_', 'g'), '__+', '_'), '^_+|_+$', '', 'g') AS mol_text)
    FROM legal
),
pairs AS (
    SELECT DISTINCT "column", coalesce(value, 'Unknown') AS value
    FROM (UNPIVOT (SELECT
        coalesce(CAST(title_txt AS VARCHAR), 'Unknown') AS title_txt, coalesce(CAST(adr_typ AS VARCHAR), 'Unknown') AS adr_typ,
        coalesce(CAST(district_cde AS VARCHAR), 'Unknown') AS district_cde, coalesce(CAST(sex_cde AS VARCHAR), 'Unknown') AS sex_cde,
        coalesce(CAST(language_cde AS VARCHAR), 'Unknown') AS language_cde, coalesce(CAST(action_desc AS VARCHAR), 'Unknown') AS action_desc,
        coalesce(CAST(orig_ord_type_cde AS VARCHAR), 'Unknown') AS orig_ord_type_cde, coalesce(CAST(ord_type_cde AS VARCHAR), 'Unknown') AS ord_type_cde,
        coalesce(CAST(ord_line_type_id AS VARCHAR), 'Unknown') AS ord_line_type_id, coalesce(CAST(hp_cde AS VARCHAR), 'Unknown') AS hp_cde,
        coalesce(CAST(shp_type_cde AS VARCHAR), 'Unknown') AS shp_type_cde, coalesce(CAST(cool_class_cde AS VARCHAR), 'Unknown') AS cool_class_cde,
        coalesce(CAST(doc_type_cde AS VARCHAR), 'Unknown') AS doc_type_cde, coalesce(CAST(line_discount_cde AS VARCHAR), 'Unknown') AS line_discount_cde,
        coalesce(CAST(interact_cde AS VARCHAR), 'Unknown') AS interact_cde, coalesce(CAST(pay_rspbl AS VARCHAR), 'Unknown') AS pay_rspbl,
        coalesce(CAST(pay_rspbl_type AS VARCHAR), 'Unknown') AS pay_rspbl_type, coalesce(CAST(main_supplier AS VARCHAR), 'Unknown') AS main_supplier,
        coalesce(CAST(product_unit_container AS VARCHAR), 'Unknown') AS product_unit_container, coalesce(CAST(product_unit AS VARCHAR), 'Unknown') AS product_unit,
        coalesce(CAST(product_type AS VARCHAR), 'Unknown') AS product_type, coalesce(CAST(product_availability AS VARCHAR), 'Unknown') AS product_availability,
        coalesce(CAST(product_dispension_type AS VARCHAR), 'Unknown') AS product_dispension_type,
        coalesce(CAST(product_dispension_type_class AS VARCHAR), 'Unknown') AS product_dispension_type_class,
        coalesce(CAST(product_company AS VARCHAR), 'Unknown') AS product_company, coalesce(CAST(product_class_pcg AS VARCHAR), 'Unknown') AS product_class_pcg,
        coalesce(CAST(product_description AS VARCHAR), 'Unknown') AS product_description,
        coalesce(CAST(product_generics_code AS VARCHAR), 'Unknown') AS product_generics_code,
        coalesce(CAST(product_basename AS VARCHAR), 'Unknown') AS product_basename, coalesce(CAST(product_segment AS VARCHAR), 'Unknown') AS product_segment,
        coalesce(CAST(product_therapeutic_index_code AS VARCHAR), 'Unknown') AS product_therapeutic_index_code,
        coalesce(CAST(product_atc_ephmra AS VARCHAR), 'Unknown') AS product_atc_ephmra, coalesce(CAST(product_atc_who AS VARCHAR), 'Unknown') AS product_atc_who,
        coalesce(CAST(atc_who_level_1 AS VARCHAR), 'Unknown') AS atc_who_level_1, coalesce(CAST(atc_who_level_2 AS VARCHAR), 'Unknown') AS atc_who_level_2,
        coalesce(CAST(atc_who_level_3 AS VARCHAR), 'Unknown') AS atc_who_level_3, coalesce(CAST(atc_who_level_4 AS VARCHAR), 'Unknown') AS atc_who_level_4,
        coalesce(CAST(atc_who_level_5 AS VARCHAR), 'Unknown') AS atc_who_level_5,
        coalesce(CAST(product_category_management AS VARCHAR), 'Unknown') AS product_category_management,
        coalesce(CAST(category_management_level_1 AS VARCHAR), 'Unknown') AS category_management_level_1,
        coalesce(CAST(category_management_level_2 AS VARCHAR), 'Unknown') AS category_management_level_2,
        coalesce(CAST(category_management_level_3 AS VARCHAR), 'Unknown') AS category_management_level_3,
        coalesce(CAST(category_management_level_4 AS VARCHAR), 'Unknown') AS category_management_level_4,
        coalesce(CAST(category_management_level_5 AS VARCHAR), 'Unknown') AS category_management_level_5,
        coalesce(CAST(iqvia_stop AS VARCHAR), 'Unknown') AS iqvia_stop, coalesce(CAST(pipeline_actual AS VARCHAR), 'Unknown') AS pipeline_actual,
        coalesce(CAST(pipeline_history AS VARCHAR), 'Unknown') AS pipeline_history, coalesce(CAST(pipeline_start AS VARCHAR), 'Unknown') AS pipeline_start,
        coalesce(CAST(pipeline_end AS VARCHAR), 'Unknown') AS pipeline_end, coalesce(CAST(ART_BASENAME AS VARCHAR), 'Unknown') AS ART_BASENAME,
        coalesce(CAST(ART_FULLNAME AS VARCHAR), 'Unknown') AS ART_FULLNAME, coalesce(CAST(ART_FORM AS VARCHAR), 'Unknown') AS ART_FORM,
        coalesce(CAST(CONCT AS VARCHAR), 'Unknown') AS CONCT, coalesce(CAST(mol_text AS VARCHAR), 'Unknown') AS mol_text,
        coalesce(CAST(mono_combi AS VARCHAR), 'Unknown') AS mono_combi, coalesce(CAST(prev_product_atc AS VARCHAR), 'Unknown') AS prev_product_atc
        FROM cleaned) ON COLUMNS(*) INTO NAME "column" VALUE value)
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "binary") - 1 AS BIGINT) AS code
FROM pairs
