-- uses: refill_lines
scored AS (
    SELECT l.active_flag AS label, coalesce(r.mean_adherence_score, 0.0) AS score
    FROM labels l LEFT JOIN report r USING (cust_no)
),
pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS s
    FROM scored p, scored n WHERE p.label = 1 AND n.label = 0
)
SELECT CASE WHEN (SELECT count(*) FROM scored WHERE label = 1) > 0
             AND (SELECT count(*) FROM scored WHERE label = 0) > 0
            THEN (SELECT s FROM pairs) / ((SELECT count(*) FROM scored WHERE label = 1)
                                          * (SELECT count(*) FROM scored WHERE label = 0))
       END AS auc,
       (SELECT count(*) FROM scored WHERE label = 1) AS positives,
       (SELECT count(*) FROM scored WHERE label = 0) AS negatives
