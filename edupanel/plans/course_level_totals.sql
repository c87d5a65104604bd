-- Load per course level and provider-year.
SELECT Course_level, code_year, coalesce(sum(EFTSL), 0.0) AS eftsl
FROM student_load WHERE Course_level IS NOT NULL AND code_year IS NOT NULL
GROUP BY Course_level, code_year
