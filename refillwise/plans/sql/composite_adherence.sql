-- uses: refill_lines
SELECT r.cust_no,
       avg(rp.mean_adherence_score
           / (1.0 + abs(g.mean_refill_gap_recent - g.mean_refill_gap_overall)))
           AS mean_composite_adherence_score
FROM rem r
JOIN groups g USING (cust_no, pharm_no, product_atc)
JOIN report rp USING (cust_no)
GROUP BY r.cust_no
