-- Load per year, sector type and broad field across all providers.
WITH codes AS ({field_codes})
SELECT l.ref_year, p.TEQSA_type, c.code AS bfoe, coalesce(sum(l.EFTSL), 0.0) AS eftsl
FROM student_load l JOIN codes c ON l.primary_BFOE = c.label
JOIN providers p ON l.provider_code = p.provider_code
GROUP BY 1, 2, 3
