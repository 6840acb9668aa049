SELECT 'articles' AS "table",
       (SELECT count(*) FROM articles) AS rows,
       (SELECT count(DISTINCT PHARMACODE) FROM articles) AS distinct_keys,
       (SELECT count(*) FROM articles WHERE PHARMACODE IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT PHARMACODE FROM articles WHERE PHARMACODE IS NOT NULL
                              GROUP BY PHARMACODE HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT official_pharmacode) FROM order_lines
        WHERE official_pharmacode IS NOT NULL
          AND official_pharmacode NOT IN (SELECT PHARMACODE FROM articles)) AS unmatched
UNION ALL
SELECT 'molecules',
       (SELECT count(*) FROM molecules),
       (SELECT count(DISTINCT ART_ANR) FROM molecules),
       (SELECT count(*) FROM molecules WHERE ART_ANR IS NULL),
       (SELECT count(*) FROM (SELECT ART_ANR FROM molecules WHERE ART_ANR IS NOT NULL
                              GROUP BY ART_ANR HAVING count(*) > 1)),
       (SELECT count(DISTINCT ART_ANR) FROM articles
        WHERE ART_ANR IS NOT NULL
          AND ART_ANR NOT IN (SELECT ART_ANR FROM molecules WHERE ART_ANR IS NOT NULL))
