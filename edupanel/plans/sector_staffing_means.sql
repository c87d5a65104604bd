-- Observed staffing means and benchmark means per year and sector type.
SELECT ref_year, TEQSA_type, avg(sessional_prop_type_avg) AS sessional_prop_type_avg,
       avg(sessional_prop) AS sessional_prop, avg(ssr_all_type_avg) AS ssr_all_type_avg,
       avg(ssr_salaried_type_avg) AS ssr_salaried_type_avg, avg(ssr_all) AS ssr_all
FROM ({panel_all}) WHERE TEQSA_type IS NOT NULL GROUP BY ref_year, TEQSA_type
