-- Academic FTE totals, sessional share and provider count per year and sector type.
WITH s AS (
  SELECT a.ref_year, p.TEQSA_type, sum(a.tab1_academic_FTE) AS all_fte,
         sum(a.tab2_academic_FTE) AS salaried_fte, count(DISTINCT a.provider_code) AS providers
  FROM academic_staff a JOIN providers p ON a.provider_code = p.provider_code
  GROUP BY 1, 2
)
SELECT ref_year, TEQSA_type, all_fte, salaried_fte,
       (all_fte - salaried_fte) / nullif(all_fte, 0) AS sessional_prop, providers
FROM s
