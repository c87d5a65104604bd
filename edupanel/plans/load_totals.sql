-- Total load and row count per provider-year over every load row.
SELECT code_year, coalesce(sum(EFTSL), 0.0) AS eftsl, count(*) AS "rows"
FROM student_load WHERE code_year IS NOT NULL GROUP BY code_year
