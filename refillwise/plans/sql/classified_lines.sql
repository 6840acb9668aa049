-- uses: refill_lines
SELECT cust_no, ord_no, ord_line_no, extract_ts, transaction_dte, pharm_no,
       official_pharmacode, ART_ANR, ART_BASENAME, ART_FULLNAME, ART_FORM,
       CONCT, ART_MULTIPL, mol_text, mono_combi, product_atc, mixed_dot,
       dot_unit AS product_dot_unit_pcg
FROM classified
