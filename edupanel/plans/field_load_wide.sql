-- Load per provider-year in one column per broad field (0 where a field has none).
SELECT code_year,
  coalesce(sum(CASE WHEN primary_BFOE = '01 Natural and Physical Sciences' THEN EFTSL END), 0.0) AS nat_phys_sci,
  coalesce(sum(CASE WHEN primary_BFOE = '02 Information Technology' THEN EFTSL END), 0.0) AS info_tech,
  coalesce(sum(CASE WHEN primary_BFOE = '03 Engineering and Related Technologies' THEN EFTSL END), 0.0) AS engineering,
  coalesce(sum(CASE WHEN primary_BFOE = '04 Architecture and Building' THEN EFTSL END), 0.0) AS arch_build,
  coalesce(sum(CASE WHEN primary_BFOE = '05 Agriculture, Environmental and Related Studies' THEN EFTSL END), 0.0) AS agri_env,
  coalesce(sum(CASE WHEN primary_BFOE = '06 Health' THEN EFTSL END), 0.0) AS health,
  coalesce(sum(CASE WHEN primary_BFOE = '07 Education' THEN EFTSL END), 0.0) AS education,
  coalesce(sum(CASE WHEN primary_BFOE = '08 Management and Commerce' THEN EFTSL END), 0.0) AS mge_com,
  coalesce(sum(CASE WHEN primary_BFOE = '09 Society and Culture' THEN EFTSL END), 0.0) AS soc_cult,
  coalesce(sum(CASE WHEN primary_BFOE = '10 Creative Arts' THEN EFTSL END), 0.0) AS creat_art,
  coalesce(sum(CASE WHEN primary_BFOE = '11 Food, Hospitality and Personal Services' THEN EFTSL END), 0.0) AS food_hosp,
  coalesce(sum(CASE WHEN primary_BFOE = '12 Mixed Field Programmes' THEN EFTSL END), 0.0) AS mixed,
  coalesce(sum(CASE WHEN primary_BFOE = '13 Non-award courses' THEN EFTSL END), 0.0) AS non_award
FROM student_load WHERE primary_BFOE IS NOT NULL AND code_year IS NOT NULL GROUP BY code_year
