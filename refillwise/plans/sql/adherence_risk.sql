-- uses: refill_lines
SELECT cust_no, proportion_improving, proportion_stable, proportion_declining,
       itd_ratio, adherence_risk_score
FROM risk
