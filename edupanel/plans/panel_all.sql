-- The provider-year panel with implausible staff ratios and sessional shares masked.
SELECT * REPLACE (
  CASE WHEN ssr_all < 0.00001 THEN NULL ELSE ssr_all END AS ssr_all,
  CASE WHEN sessional_prop < 0.00001 OR sessional_prop > 0.99999 THEN NULL ELSE sessional_prop END AS sessional_prop
) FROM ({panel_unmasked})
