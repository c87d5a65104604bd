-- Each field's load, the provider-year's total over the 13 fields and the field's share.
WITH long AS ({field_load_long}),
tot AS (SELECT code_year, sum(eftsl) AS eftsl_sum FROM long GROUP BY code_year)
SELECT l.code_year, l.bfoe, l.eftsl, t.eftsl_sum,
       CASE WHEN l.eftsl <> 0 THEN l.eftsl / nullif(t.eftsl_sum, 0) END AS eftsl_prop
FROM long l JOIN tot t USING (code_year)
