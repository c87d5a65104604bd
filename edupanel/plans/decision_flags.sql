-- One row per kept decision and matching register listing (once when unlisted).
WITH rec AS ({decision_records}), r AS (SELECT ProviderID FROM provider_register WHERE ProviderID IS NOT NULL)
SELECT rec.prv, rec.ref_year, rec.dec_negative, rec.dec_rejected, rec.dec_condition, rec.dec_staff_ratio, rec.dec_sessional, rec.dec_attrition, rec.dec_progress
FROM rec LEFT JOIN r ON r.ProviderID = rec.prv
