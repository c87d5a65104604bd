-- The joined provider-year panel before masking implausible staffing values.
WITH prov AS (
  SELECT provider_name, provider_code, prv, coalesce(affiliation, 'NUHEP') AS affiliation,
         coalesce(affil_status, 'current') AS affil_status, profit, type, ownership, TEQSA_type
  FROM providers WHERE provider_name IS NOT NULL
),
rates AS ({performance_rates}),
staff AS ({staff_features}),
pg AS ({postgrad_share}),
intl AS ({international_share}),
mix AS ({field_mix})
SELECT p.provider_name, p.prv, p.affiliation, p.affil_status, p.profit, p.type, p.ownership, p.TEQSA_type,
       r.ref_year, r.code_year, r.success_all, r.success_dom, r.success_int,
       r.attrition_all, r.attrition_dom, r.attrition_int,
       s.all_fte, s.salaried_fte, s.senior_fte, s.senior_headcount, s.sessional_fte,
       s.sessional_prop, s.senior_prop, s.ssr_all,
       m.primary_bfoe, m.eftsl_sum, m.primary_bfoe_prop, m.bfoe_entropy, m.bfoe_gini_impurity,
       pg.postgrad_prop, intl.int_prop,
       b.ssr_all_type_avg, b.ssr_salaried_type_avg, b.sessional_prop_type_avg
FROM prov p
JOIN rates r ON p.provider_code = r.provider_code
LEFT JOIN staff s ON s.code_year = r.code_year
LEFT JOIN mix m ON m.code_year = r.code_year
LEFT JOIN pg ON pg.code_year = r.code_year
LEFT JOIN intl ON intl.code_year = r.code_year
LEFT JOIN sector_averages b ON b.TEQSA_type = p.TEQSA_type AND b.ref_year = r.ref_year
