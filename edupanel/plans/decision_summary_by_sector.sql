-- Distinct providers, records and adverse records per sector type and year.
WITH rec AS ({decision_records}), r AS (SELECT ProviderID FROM provider_register WHERE ProviderID IS NOT NULL),
c AS (
  SELECT rec.prv, CAST(rec.ref_year AS INTEGER) AS ref_year, rec.DecisionType,
         rec.dec_rejected, rec.dec_condition, rec.dec_staff_ratio, rec.dec_sessional, rec.dec_attrition,
         rec.dec_progress, rec.dec_negative
  FROM rec LEFT JOIN r ON r.ProviderID = rec.prv
  WHERE rec.prv IS NOT NULL AND regexp_full_match(rec.ref_year, '[0-9]+') AND TRY_CAST(rec.ref_year AS INTEGER) IS NOT NULL
)
SELECT p.TEQSA_type, c.ref_year, count(DISTINCT c.prv) AS providers, count(*) AS records,
       count(*) FILTER (WHERE coalesce(dec_rejected, false) OR coalesce(dec_condition, false)) AS formal_adverse,
       count(*) FILTER (WHERE coalesce(dec_rejected, false) OR coalesce(dec_condition, false) OR coalesce(dec_staff_ratio, false)
                        OR coalesce(dec_sessional, false) OR coalesce(dec_attrition, false) OR coalesce(dec_progress, false)) AS any_adverse
FROM c LEFT JOIN providers p ON p.prv = c.prv
GROUP BY p.TEQSA_type, c.ref_year
