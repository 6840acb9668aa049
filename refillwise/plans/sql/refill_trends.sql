-- uses: refill_lines
SELECT cust_no, pharm_no, product_atc, mean_refill_gap_overall,
       mean_refill_gap_recent, refill_trend
FROM groups
