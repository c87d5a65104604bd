-- International share of load per year and sector type.
WITH s AS (
  SELECT l.ref_year, p.TEQSA_type,
         coalesce(sum(CASE WHEN l.citizenship = 'International' THEN l.EFTSL END), 0.0) AS i,
         coalesce(sum(CASE WHEN l.citizenship = 'Domestic' THEN l.EFTSL END), 0.0) AS d
  FROM student_load l JOIN providers p ON l.provider_code = p.provider_code
  GROUP BY 1, 2
)
SELECT ref_year, TEQSA_type, coalesce(i / nullif(i + d, 0), 0.0) AS int_prop FROM s
