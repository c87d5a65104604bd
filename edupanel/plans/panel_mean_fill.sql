-- The panel with each gap of the imputed columns filled by the column mean.
WITH p AS ({panel_all})
SELECT * REPLACE (
  coalesce(primary_bfoe_prop, (SELECT avg(primary_bfoe_prop) FROM p)) AS primary_bfoe_prop,
  coalesce(bfoe_entropy, (SELECT avg(bfoe_entropy) FROM p)) AS bfoe_entropy,
  coalesce(bfoe_gini_impurity, (SELECT avg(bfoe_gini_impurity) FROM p)) AS bfoe_gini_impurity,
  coalesce(postgrad_prop, (SELECT avg(postgrad_prop) FROM p)) AS postgrad_prop,
  coalesce(int_prop, (SELECT avg(int_prop) FROM p)) AS int_prop,
  coalesce(sessional_prop_type_avg, (SELECT avg(sessional_prop_type_avg) FROM p)) AS sessional_prop_type_avg,
  coalesce(sessional_prop, (SELECT avg(sessional_prop) FROM p)) AS sessional_prop,
  coalesce(senior_prop, (SELECT avg(senior_prop) FROM p)) AS senior_prop,
  coalesce(ssr_all_type_avg, (SELECT avg(ssr_all_type_avg) FROM p)) AS ssr_all_type_avg,
  coalesce(ssr_salaried_type_avg, (SELECT avg(ssr_salaried_type_avg) FROM p)) AS ssr_salaried_type_avg,
  coalesce(ssr_all, (SELECT avg(ssr_all) FROM p)) AS ssr_all,
  coalesce(success_dom, (SELECT avg(success_dom) FROM p)) AS success_dom,
  coalesce(success_int, (SELECT avg(success_int) FROM p)) AS success_int,
  coalesce(success_all, (SELECT avg(success_all) FROM p)) AS success_all,
  coalesce(attrition_dom, (SELECT avg(attrition_dom) FROM p)) AS attrition_dom,
  coalesce(attrition_int, (SELECT avg(attrition_int) FROM p)) AS attrition_int,
  coalesce(attrition_all, (SELECT avg(attrition_all) FROM p)) AS attrition_all
) FROM p
