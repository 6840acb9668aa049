-- uses: refill_lines
SELECT cust_no, dominant_refill_trend,
       CASE WHEN dominant_refill_trend = 'Improving' THEN 1 ELSE 0 END AS improving_flag,
       CASE WHEN dominant_refill_trend = 'Declining' THEN 1 ELSE 0 END AS declining_flag,
       CASE WHEN dominant_refill_trend = 'Stable' THEN 1 ELSE 0 END AS stable_flag
FROM (SELECT cust_no,
             CASE WHEN "Improving" > "Stable" AND "Improving" > "Declining" THEN 'Improving'
                  WHEN "Declining" > "Stable" THEN 'Declining'
                  ELSE 'Stable' END AS dominant_refill_trend
      FROM counts)
