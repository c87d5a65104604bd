-- One negative flag per provider and integer year, with the record count.
WITH rec AS ({decision_records}), r AS (SELECT ProviderID FROM provider_register WHERE ProviderID IS NOT NULL),
c AS (
  SELECT rec.prv, CAST(rec.ref_year AS INTEGER) AS ref_year, rec.DecisionType,
         rec.dec_rejected, rec.dec_condition, rec.dec_staff_ratio, rec.dec_sessional, rec.dec_attrition,
         rec.dec_progress, rec.dec_negative
  FROM rec LEFT JOIN r ON r.ProviderID = rec.prv
  WHERE rec.prv IS NOT NULL AND regexp_full_match(rec.ref_year, '[0-9]+') AND TRY_CAST(rec.ref_year AS INTEGER) IS NOT NULL
)
SELECT prv, ref_year, bool_or(dec_negative) AS dec_negative, count(*) AS records
FROM c WHERE dec_negative IS NOT NULL GROUP BY prv, ref_year
