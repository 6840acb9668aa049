-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte,
       mixed_mean_DOT, time_factor,
       atc_similarity_factor, product_change_factor,
       time_factor + atc_similarity_factor + product_change_factor
           AS product_switch_affinity,
       coalesce(mixed_dot, 0) - coalesce(mixed_mean_DOT, 0) AS normalized_mixed_DOT
FROM switching
