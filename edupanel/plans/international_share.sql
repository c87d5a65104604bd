-- International share of international plus domestic load per provider-year.
WITH s AS (
  SELECT code_year,
         coalesce(sum(CASE WHEN citizenship = 'International' THEN EFTSL END), 0.0) AS i,
         coalesce(sum(CASE WHEN citizenship = 'Domestic' THEN EFTSL END), 0.0) AS d
  FROM student_load WHERE citizenship IS NOT NULL AND code_year IS NOT NULL GROUP BY code_year
)
SELECT code_year, coalesce(i / nullif(i + d, 0), 0.0) AS int_prop FROM s
