-- All six rate extracts stacked by measure and student group.
SELECT code_year, 'success' AS measure, 'all' AS student_group, success_rate AS rate FROM success_rate_overall
UNION ALL SELECT code_year, 'success', 'domestic', success_rate FROM success_rate_domestic
UNION ALL SELECT code_year, 'success', 'international', success_rate FROM success_rate_international
UNION ALL SELECT code_year, 'attrition', 'all', attrition_rate FROM attrition_rate_overall
UNION ALL SELECT code_year, 'attrition', 'domestic', attrition_rate FROM attrition_rate_domestic
UNION ALL SELECT code_year, 'attrition', 'international', attrition_rate FROM attrition_rate_international
