-- Postgraduate coursework share of postgraduate plus undergraduate load per provider-year.
WITH s AS (
  SELECT code_year,
         coalesce(sum(CASE WHEN Course_level = 'Postgrad by course' THEN EFTSL END), 0.0) AS p,
         coalesce(sum(CASE WHEN Course_level = 'Undergrad' THEN EFTSL END), 0.0) AS u
  FROM student_load WHERE Course_level IS NOT NULL AND code_year IS NOT NULL GROUP BY code_year
)
SELECT code_year, coalesce(p / nullif(p + u, 0), 0.0) AS postgrad_prop FROM s
