-- Student-load facts as delivered.
SELECT provider_code, ref_year, code_year, Course_level, citizenship, primary_BFOE,
       CASE WHEN isnan(EFTSL) THEN NULL ELSE EFTSL END AS EFTSL
FROM student_load
