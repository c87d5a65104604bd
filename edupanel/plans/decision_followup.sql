-- Mean figures of providers in a year and the next, by the regulator's decisions in the first.
WITH p AS (
  SELECT DISTINCT code_year, prv, ref_year, success_all, attrition_all, sessional_prop, ssr_all FROM ({panel_all})
), y AS (
  SELECT prv, ref_year, 'success_all' AS measure, avg(success_all) AS value FROM p GROUP BY ALL
  UNION ALL SELECT prv, ref_year, 'attrition_all', avg(attrition_all) FROM p GROUP BY ALL
  UNION ALL SELECT prv, ref_year, 'sessional_prop', avg(sessional_prop) FROM p GROUP BY ALL
  UNION ALL SELECT prv, ref_year, 'ssr_all', avg(ssr_all) FROM p GROUP BY ALL
), k AS (
  SELECT * FROM ({decision_negative_keys}) WHERE regexp_full_match(ref_year, '[0-9]+')
)
SELECT CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.prv = y.prv AND k.ref_year::INT = y.ref_year AND dec_negative) THEN 'negative'
            WHEN EXISTS (SELECT 1 FROM k WHERE k.prv = y.prv AND k.ref_year::INT = y.ref_year) THEN 'other'
            ELSE 'none' END AS decision_status,
  y.measure, count(*) AS provider_years, avg(y.value) AS mean_before, avg(n.value) AS mean_after
FROM y JOIN y n ON n.prv = y.prv AND n.ref_year = y.ref_year + 1 AND n.measure = y.measure
WHERE y.value IS NOT NULL AND n.value IS NOT NULL
GROUP BY ALL
