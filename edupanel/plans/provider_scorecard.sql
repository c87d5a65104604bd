-- Each provider-year's figures beside last year's and those of its peers (same year and sector type).
WITH p AS (
  SELECT DISTINCT code_year, prv, ref_year, TEQSA_type, success_all, attrition_all, sessional_prop, ssr_all
  FROM ({panel_all})
), v AS (
  SELECT code_year, 'success_all' AS measure, prv, ref_year, TEQSA_type, success_all AS value FROM p
  UNION ALL SELECT code_year, 'attrition_all', prv, ref_year, TEQSA_type, attrition_all FROM p
  UNION ALL SELECT code_year, 'sessional_prop', prv, ref_year, TEQSA_type, sessional_prop FROM p
  UNION ALL SELECT code_year, 'ssr_all', prv, ref_year, TEQSA_type, ssr_all FROM p
), last AS (
  SELECT prv, ref_year, measure, max(value) AS value FROM v GROUP BY ALL HAVING count(*) = 1
), groups AS (
  SELECT measure, ref_year, TEQSA_type, count(value) AS peers, median(value) AS peer_median
  FROM v WHERE TEQSA_type IS NOT NULL GROUP BY ALL
), larger AS (
  SELECT v.code_year, v.measure, count(o.value) AS n
  FROM v LEFT JOIN v o ON o.measure = v.measure AND o.ref_year = v.ref_year AND o.TEQSA_type = v.TEQSA_type AND o.value > v.value
  GROUP BY ALL
)
SELECT v.code_year, v.measure, v.prv, v.ref_year, v.TEQSA_type, v.value, last.value AS previous_value,
  g.peers, g.peer_median, CASE WHEN v.TEQSA_type IS NOT NULL THEN larger.n + 1 END AS peer_rank
FROM v
LEFT JOIN last ON last.prv = v.prv AND last.ref_year = v.ref_year - 1 AND last.measure = v.measure
LEFT JOIN groups g ON g.measure = v.measure AND g.ref_year = v.ref_year AND g.TEQSA_type = v.TEQSA_type
JOIN larger ON larger.code_year = v.code_year AND larger.measure = v.measure
WHERE v.value IS NOT NULL
