-- uses: refill_lines
SELECT r.product_segment, count(*) AS lines,
       count(*) FILTER (WHERE g.refill_trend = 1) AS improving_lines,
       count(*) FILTER (WHERE g.refill_trend = 0) AS stable_lines,
       count(*) FILTER (WHERE g.refill_trend = -1) AS declining_lines,
       avg(r.adherence_score) AS mean_adherence_score
FROM rem r JOIN groups g USING (cust_no, pharm_no, product_atc)
GROUP BY r.product_segment
