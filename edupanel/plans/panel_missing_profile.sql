-- Missing values per imputed column and the visiting order they imply.
WITH p AS ({panel_all}),
counts AS (
  UNPIVOT (
    SELECT count(*) - count(primary_bfoe_prop) AS primary_bfoe_prop,
           count(*) - count(bfoe_entropy) AS bfoe_entropy,
           count(*) - count(bfoe_gini_impurity) AS bfoe_gini_impurity,
           count(*) - count(postgrad_prop) AS postgrad_prop,
           count(*) - count(int_prop) AS int_prop,
           count(*) - count(sessional_prop_type_avg) AS sessional_prop_type_avg,
           count(*) - count(sessional_prop) AS sessional_prop,
           count(*) - count(senior_prop) AS senior_prop,
           count(*) - count(ssr_all_type_avg) AS ssr_all_type_avg,
           count(*) - count(ssr_salaried_type_avg) AS ssr_salaried_type_avg,
           count(*) - count(ssr_all) AS ssr_all,
           count(*) - count(success_dom) AS success_dom,
           count(*) - count(success_int) AS success_int,
           count(*) - count(success_all) AS success_all,
           count(*) - count(attrition_dom) AS attrition_dom,
           count(*) - count(attrition_int) AS attrition_int,
           count(*) - count(attrition_all) AS attrition_all
    FROM p
  ) ON COLUMNS(*) INTO NAME column_name VALUE missing
),
pos(column_name, pos) AS (
  VALUES ('primary_bfoe_prop', 1), ('bfoe_entropy', 2), ('bfoe_gini_impurity', 3), ('postgrad_prop', 4),
         ('int_prop', 5), ('sessional_prop_type_avg', 6), ('sessional_prop', 7), ('senior_prop', 8),
         ('ssr_all_type_avg', 9), ('ssr_salaried_type_avg', 10), ('ssr_all', 11), ('success_dom', 12),
         ('success_int', 13), ('success_all', 14), ('attrition_dom', 15), ('attrition_int', 16),
         ('attrition_all', 17)
)
SELECT c.column_name, CAST(c.missing AS BIGINT) AS missing,
       CAST(row_number() OVER (ORDER BY c.missing, p.pos) AS INTEGER) AS visit_order
FROM counts c JOIN pos p USING (column_name)
