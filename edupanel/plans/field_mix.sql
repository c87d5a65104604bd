-- Dominant broad field per provider-year with the share, entropy and Gini impurity of the
-- field mix; every tied field gives a row.  Absent fields count as 0 load.
WITH codes(label, code) AS (
  VALUES ('01 Natural and Physical Sciences', 'nat_phys_sci'),
         ('02 Information Technology', 'info_tech'),
         ('03 Engineering and Related Technologies', 'engineering'),
         ('04 Architecture and Building', 'arch_build'),
         ('05 Agriculture, Environmental and Related Studies', 'agri_env'),
         ('06 Health', 'health'),
         ('07 Education', 'education'),
         ('08 Management and Commerce', 'mge_com'),
         ('09 Society and Culture', 'soc_cult'),
         ('10 Creative Arts', 'creat_art'),
         ('11 Food, Hospitality and Personal Services', 'food_hosp'),
         ('12 Mixed Field Programmes', 'mixed'),
         ('13 Non-award courses', 'non_award')
),
sums AS (
  SELECT l.code_year, c.code, coalesce(sum(l.EFTSL), 0.0) AS s
  FROM student_load l JOIN codes c ON l.primary_BFOE = c.label
  WHERE l.code_year IS NOT NULL
  GROUP BY l.code_year, c.code
),
tot AS (
  SELECT code_year,
         sum(s) AS total,
         CASE WHEN count(*) < 13 THEN greatest(max(s), 0.0) ELSE max(s) END AS mx
  FROM sums GROUP BY code_year
),
idx AS (
  SELECT s.code_year,
         -sum(CASE WHEN s.s / nullif(t.total, 0) > 0
                   THEN (s.s / t.total) * log2(s.s / t.total) ELSE 0 END) AS entropy,
         sum(CASE WHEN s.s <> 0 THEN (s.s / nullif(t.total, 0)) * (1 - s.s / nullif(t.total, 0))
                  ELSE 0 END) AS gini
  FROM sums s JOIN tot t USING (code_year)
  GROUP BY s.code_year
)
SELECT s.code_year,
       s.code AS primary_bfoe,
       t.total AS eftsl_sum,
       s.s / nullif(t.total, 0) AS primary_bfoe_prop,
       CASE WHEN t.total <> 0 THEN i.entropy END AS bfoe_entropy,
       CASE WHEN t.total <> 0 THEN i.gini END AS bfoe_gini_impurity
FROM sums s JOIN tot t USING (code_year) JOIN idx i USING (code_year)
WHERE s.s = t.mx AND t.mx <> 0
