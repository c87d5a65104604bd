-- Staffing ratios per staff row whose provider-year has load.
WITH t AS (
  SELECT code_year, coalesce(sum(EFTSL), 0.0) AS eftsl FROM student_load GROUP BY code_year
)
SELECT a.code_year, a.tab1_academic_FTE AS all_fte, a.tab2_academic_FTE AS salaried_fte,
       a.tab3_senior_FTE AS senior_fte, a.tab3_senior_headcount_mod AS senior_headcount,
       a.tab1_academic_FTE - a.tab2_academic_FTE AS sessional_fte,
       (a.tab1_academic_FTE - a.tab2_academic_FTE) / nullif(a.tab1_academic_FTE, 0) AS sessional_prop,
       a.tab3_senior_FTE / nullif(a.tab1_academic_FTE, 0) AS senior_prop,
       t.eftsl / nullif(a.tab1_academic_FTE, 0) AS ssr_all
FROM academic_staff a JOIN t ON a.code_year = t.code_year
