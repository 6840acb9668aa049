-- Common table expressions: classified lines, history, refill features,
-- trend groups and customer trend counts. The window-per-customer form is
-- the plainest statement of the definitions.
WITH classified AS (
    SELECT o.*, a.ART_ANR, a.ART_BASENAME, a.ART_FULLNAME, a.ART_FORM,
           a.CONCT, a.ART_MULTIPL, m.mol_text, m.mono_combi,
           substr(o.product_atc_ephmra, 1, 6) AS product_atc,
           coalesce(o.product_dot_unit_pcg, 1.0) AS dot_unit
    FROM order_lines o
    JOIN articles a ON o.official_pharmacode = a.PHARMACODE
    LEFT JOIN molecules m ON m.ART_ANR = a.ART_ANR
    WHERE o.cust_no IS NOT NULL
      AND o.product_atc_who IS NOT NULL AND o.product_atc_ephmra IS NOT NULL
),
hist AS (
    SELECT *,
           row_number() OVER w AS history_pos,
           lag(pharm_no) OVER w AS prev_pharm_no,
           lag(product_atc) OVER w AS prev_product_atc,
           lag(transaction_dte) OVER w AS prev_transaction_dte,
           avg(mixed_dot) OVER (PARTITION BY cust_no) AS mixed_mean_DOT
    FROM classified
    WINDOW w AS (PARTITION BY cust_no ORDER BY transaction_dte NULLS FIRST,
                 ord_no, ord_line_no, extract_ts, ART_ANR NULLS FIRST,
                 mol_text NULLS FIRST)
),
hist2 AS (
    SELECT *,
           CAST(date_diff('day', prev_transaction_dte, transaction_dte) AS INTEGER)
               AS days_since_prev
    FROM hist
),
switching AS (
    SELECT *,
           coalesce(days_since_prev / NULLIF(mixed_mean_DOT, 0), 0.0) AS time_factor,
           CASE WHEN product_atc <> prev_product_atc THEN 1 ELSE 0 END AS atc_similarity_factor,
           CASE WHEN pharm_no <> prev_pharm_no THEN 1 ELSE 0 END AS product_change_factor
    FROM hist2
),
stats AS (
    SELECT pharm_no, product_atc,
           median(mixed_dot) AS median_DOT_per_product,
           avg(mixed_dot) AS mean_DOT_per_product
    FROM classified WHERE pharm_no IS NOT NULL
    GROUP BY pharm_no, product_atc
),
rem0 AS (
    SELECT h.*, s.median_DOT_per_product, s.mean_DOT_per_product,
           lag(s.median_DOT_per_product) OVER (PARTITION BY h.cust_no
                                               ORDER BY h.history_pos) AS prev_median_DOT
    FROM switching h
    JOIN stats s ON h.pharm_no = s.pharm_no AND h.product_atc = s.product_atc
),
rem1 AS (
    SELECT *, days_since_prev / NULLIF(prev_median_DOT, 0) AS refill_ratio
    FROM rem0
),
rem AS (
    SELECT *,
           CASE WHEN refill_ratio < 0.9 THEN 1 ELSE 0 END AS early_refill_flag,
           CASE WHEN refill_ratio > 1.1 THEN 1 ELSE 0 END AS late_refill_flag,
           1.0 / (1.0 + abs(refill_ratio - 1.0)) AS adherence_score
    FROM rem1
),
cutoff AS (
    SELECT max(transaction_dte) - 240 AS cutoff_dte FROM rem
),
groups0 AS (
    SELECT cust_no, pharm_no, product_atc,
           avg(days_since_prev) AS mean_refill_gap_overall,
           avg(CASE WHEN transaction_dte >= (SELECT cutoff_dte FROM cutoff)
                    THEN days_since_prev END) AS mean_refill_gap_recent,
           count(*) AS n_lines
    FROM rem GROUP BY cust_no, pharm_no, product_atc
),
groups AS (
    SELECT *,
           CASE WHEN mean_refill_gap_recent < mean_refill_gap_overall THEN 1
                WHEN mean_refill_gap_recent > mean_refill_gap_overall THEN -1
                ELSE 0 END AS refill_trend
    FROM groups0
),
report AS (
    SELECT cust_no,
           avg(adherence_score) AS mean_adherence_score,
           CAST(sum(early_refill_flag) AS BIGINT) AS total_early_refills,
           CAST(sum(late_refill_flag) AS BIGINT) AS total_late_refills,
           median(refill_ratio) AS median_refill_ratio,
           stddev_samp(refill_ratio) AS std_dev_refill_ratio
    FROM rem GROUP BY cust_no
),
counts AS (
    SELECT cust_no,
           CAST(sum(CASE WHEN refill_trend = 1 THEN n_lines ELSE 0 END) AS BIGINT) AS "Improving",
           CAST(sum(CASE WHEN refill_trend = 0 THEN n_lines ELSE 0 END) AS BIGINT) AS "Stable",
           CAST(sum(CASE WHEN refill_trend = -1 THEN n_lines ELSE 0 END) AS BIGINT) AS "Declining"
    FROM groups GROUP BY cust_no
),
risk AS (
    SELECT *,
           "Improving" / ("Improving" + "Stable" + "Declining") AS proportion_improving,
           "Stable" / ("Improving" + "Stable" + "Declining") AS proportion_stable,
           "Declining" / ("Improving" + "Stable" + "Declining") AS proportion_declining,
           "Improving" / ("Declining" + 1.0) AS itd_ratio,
           ("Declining" + 0.5 * "Stable" - 0.5 * "Improving")
               / ("Improving" + "Stable" + "Declining") AS adherence_risk_score
    FROM counts
),
labels AS (
    SELECT cust_no,
           max(CASE WHEN days_since_last_order <= 180 THEN 1 ELSE 0 END) AS active_flag,
           max(CASE WHEN days_since_last_order > 365 THEN 1 ELSE 0 END) AS inactive_flag
    FROM rem GROUP BY cust_no
),
