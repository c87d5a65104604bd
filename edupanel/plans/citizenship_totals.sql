-- Load per citizenship group and provider-year.
SELECT citizenship, code_year, coalesce(sum(EFTSL), 0.0) AS eftsl
FROM student_load WHERE citizenship IS NOT NULL AND code_year IS NOT NULL
GROUP BY citizenship, code_year
