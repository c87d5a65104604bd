-- Published salaried staff ratio against ssr_all / (1 - sessional share).
WITH s AS (
  SELECT TEQSA_type, ref_year, ssr_salaried_type_avg,
         ssr_all_type_avg / nullif(1 - sessional_prop_type_avg, 0) AS implied
  FROM sector_averages
)
SELECT TEQSA_type, ref_year, implied, ssr_salaried_type_avg - implied AS residual,
       abs(ssr_salaried_type_avg - implied) <= 1e-6 * abs(implied) AS ok
FROM s
