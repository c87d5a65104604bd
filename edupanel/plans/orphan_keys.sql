-- Provider references that resolve to no provider, per source.
WITH dec AS (
  SELECT regexp_replace(ProviderID, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS k FROM regulator_decisions
)
SELECT 'student_load' AS source, CAST(provider_code AS VARCHAR) AS key, count(*) AS "rows"
FROM student_load WHERE provider_code IS NOT NULL
  AND provider_code NOT IN (SELECT provider_code FROM providers WHERE provider_code IS NOT NULL)
GROUP BY provider_code
UNION ALL
SELECT 'academic_staff', CAST(provider_code AS VARCHAR), count(*)
FROM academic_staff WHERE provider_code IS NOT NULL
  AND provider_code NOT IN (SELECT provider_code FROM providers WHERE provider_code IS NOT NULL)
GROUP BY provider_code
UNION ALL
SELECT 'success_rate_overall', CAST(provider_code AS VARCHAR), count(*)
FROM success_rate_overall WHERE provider_code IS NOT NULL
  AND provider_code NOT IN (SELECT provider_code FROM providers WHERE provider_code IS NOT NULL)
GROUP BY provider_code
UNION ALL
SELECT 'regulator_decisions', k, count(*) FROM dec
WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT prv FROM providers WHERE prv IS NOT NULL)
GROUP BY k
UNION ALL
SELECT 'provider_register', ProviderID, count(*) FROM provider_register
WHERE ProviderID IS NOT NULL AND ProviderID NOT IN (SELECT prv FROM providers WHERE prv IS NOT NULL)
GROUP BY ProviderID
