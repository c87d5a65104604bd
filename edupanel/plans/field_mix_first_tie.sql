-- Field mix keeping only the first tied field in label order per provider-year.
WITH mix AS ({field_mix}),
ord(code, pos) AS (
  VALUES ('nat_phys_sci', 1), ('info_tech', 2), ('engineering', 3), ('arch_build', 4), ('agri_env', 5),
         ('health', 6), ('education', 7), ('mge_com', 8), ('soc_cult', 9), ('creat_art', 10),
         ('food_hosp', 11), ('mixed', 12), ('non_award', 13)
),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.code_year ORDER BY o.pos) AS rn
  FROM mix m JOIN ord o ON m.primary_bfoe = o.code
)
SELECT code_year, primary_bfoe, eftsl_sum, primary_bfoe_prop, bfoe_entropy, bfoe_gini_impurity
FROM ranked WHERE rn = 1
