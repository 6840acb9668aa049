-- uses: refill_lines
scored AS (
    SELECT l.active_flag AS y,
           CASE WHEN r.mean_adherence_score >= 0.5 THEN 1 ELSE 0 END AS p
    FROM labels l LEFT JOIN report r USING (cust_no)
),
c AS (
    SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn,
           count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn
    FROM scored
),
per AS (
    SELECT '1' AS label,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
           tp + fn AS support FROM c
    UNION ALL
    SELECT '0',
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END,
           tn + fp FROM c
),
per_f AS (
    SELECT *, CASE WHEN precision + recall > 0
                   THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1_score
    FROM per
)
SELECT label, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM per_f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM per_f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1_score * support) / sum(support), CAST(sum(support) AS BIGINT) FROM per_f
UNION ALL
SELECT 'accuracy', NULL, NULL, (tp + tn) / (tp + tn + fp + fn), CAST(tp + tn + fp + fn AS BIGINT) FROM c
