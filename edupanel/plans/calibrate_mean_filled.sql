-- Benchmark calibration of non-university rows of the mean-filled panel, multipliers 1.
WITH p AS ({panel_mean_fill}),
g AS (
  SELECT ref_year, TEQSA_type,
         avg(sessional_prop_type_avg) - avg(sessional_prop) AS sessional_diff,
         avg(ssr_all_type_avg) - avg(ssr_all) AS ssr_all_diff
  FROM p WHERE TEQSA_type IS NOT NULL GROUP BY ref_year, TEQSA_type
),
c AS (
  SELECT p.* REPLACE (
           CASE WHEN p.TEQSA_type IS DISTINCT FROM 'university' THEN 1.0 * (p.sessional_prop + g.sessional_diff) ELSE p.sessional_prop END AS sessional_prop,
           CASE WHEN p.TEQSA_type IS DISTINCT FROM 'university' THEN 1.0 * (p.ssr_all + g.ssr_all_diff) ELSE p.ssr_all END AS ssr_all)
  FROM p LEFT JOIN g ON p.ref_year = g.ref_year AND p.TEQSA_type = g.TEQSA_type
),
d AS (SELECT *, ssr_all * (1.0 / nullif(1.0 - sessional_prop, 0)) AS ssr_salaried FROM c)
SELECT code_year, prv, provider_name, ref_year, type, TEQSA_type, ownership, profit, affiliation, affil_status,
       round_even(eftsl_sum, 3) + 0.0 AS eftsl_sum, primary_bfoe,
       round_even(primary_bfoe_prop, 3) + 0.0 AS primary_bfoe_prop,
       round_even(bfoe_entropy, 3) + 0.0 AS bfoe_entropy,
       round_even(bfoe_gini_impurity, 3) + 0.0 AS bfoe_gini_impurity,
       round_even(postgrad_prop, 3) + 0.0 AS postgrad_prop,
       round_even(int_prop, 3) + 0.0 AS int_prop,
       round_even(sessional_prop, 3) + 0.0 AS sessional_prop,
       round_even(senior_prop, 3) + 0.0 AS senior_prop,
       round_even(ssr_all, 3) + 0.0 AS ssr_all,
       round_even(ssr_salaried, 3) + 0.0 AS ssr_salaried,
       round_even(success_dom, 3) + 0.0 AS success_dom,
       round_even(success_int, 3) + 0.0 AS success_int,
       round_even(success_all, 3) + 0.0 AS success_all,
       round_even(attrition_dom, 3) + 0.0 AS attrition_dom,
       round_even(attrition_int, 3) + 0.0 AS attrition_int,
       round_even(attrition_all, 3) + 0.0 AS attrition_all
FROM d
