-- Published sector averages as delivered.
SELECT TEQSA_type, ref_year, ssr_all_type_avg, ssr_salaried_type_avg, sessional_prop_type_avg
FROM sector_averages
