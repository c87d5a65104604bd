-- Flag counts of kept decisions per provider, year and decision type, register repeats included.
WITH rec AS ({decision_records}), r AS (SELECT ProviderID FROM provider_register WHERE ProviderID IS NOT NULL),
c AS (
  SELECT rec.prv, CAST(rec.ref_year AS INTEGER) AS ref_year, rec.DecisionType,
         rec.dec_rejected, rec.dec_condition, rec.dec_staff_ratio, rec.dec_sessional, rec.dec_attrition,
         rec.dec_progress, rec.dec_negative
  FROM rec LEFT JOIN r ON r.ProviderID = rec.prv
  WHERE rec.prv IS NOT NULL AND regexp_full_match(rec.ref_year, '[0-9]+') AND TRY_CAST(rec.ref_year AS INTEGER) IS NOT NULL
)
SELECT prv, ref_year, DecisionType,
       count(*) FILTER (WHERE coalesce(dec_rejected, false) OR coalesce(dec_condition, false) OR coalesce(dec_staff_ratio, false)
                          OR coalesce(dec_sessional, false) OR coalesce(dec_attrition, false) OR coalesce(dec_progress, false)) AS dec_any_adverse,
       count(*) FILTER (WHERE coalesce(dec_rejected, false) OR coalesce(dec_condition, false)) AS dec_formal_adverse,
       count(*) FILTER (WHERE dec_rejected) AS dec_rejected,
       count(*) FILTER (WHERE dec_condition) AS dec_condition,
       count(*) FILTER (WHERE dec_staff_ratio) AS dec_staff_ratio,
       count(*) FILTER (WHERE dec_sessional) AS dec_sessional,
       count(*) FILTER (WHERE dec_attrition) AS dec_attrition,
       count(*) FILTER (WHERE dec_progress) AS dec_progress
FROM c GROUP BY prv, ref_year, DecisionType
