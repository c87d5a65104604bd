-- Which sources report each provider-year.
WITH k AS (
  SELECT code_year, 0 AS src FROM student_load UNION ALL
  SELECT code_year, 1 FROM academic_staff UNION ALL
  SELECT code_year, 2 FROM success_rate_overall UNION ALL
  SELECT code_year, 3 FROM success_rate_domestic UNION ALL
  SELECT code_year, 4 FROM success_rate_international UNION ALL
  SELECT code_year, 5 FROM attrition_rate_overall UNION ALL
  SELECT code_year, 6 FROM attrition_rate_domestic UNION ALL
  SELECT code_year, 7 FROM attrition_rate_international
)
SELECT code_year, bool_or(src = 0) AS has_load, bool_or(src = 1) AS has_staff,
       bool_or(src = 2) AS has_success_all, bool_or(src = 3) AS has_success_dom,
       bool_or(src = 4) AS has_success_int, bool_or(src = 5) AS has_attrition_all,
       bool_or(src = 6) AS has_attrition_dom, bool_or(src = 7) AS has_attrition_int
FROM k WHERE code_year IS NOT NULL GROUP BY code_year
