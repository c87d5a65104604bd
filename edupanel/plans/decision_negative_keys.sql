-- Distinct provider, year text and negative flag of kept decisions.
SELECT DISTINCT prv, ref_year, dec_negative FROM ({decision_records})
WHERE prv IS NOT NULL AND ref_year IS NOT NULL AND dec_negative IS NOT NULL
