-- Benchmark mean minus observed mean of sessional share and staff ratio per year and sector type.
SELECT ref_year, TEQSA_type,
       avg(sessional_prop_type_avg) - avg(sessional_prop) AS sessional_diff,
       avg(ssr_all_type_avg) - avg(ssr_all) AS ssr_all_diff
FROM ({panel_mean_fill}) WHERE TEQSA_type IS NOT NULL GROUP BY ref_year, TEQSA_type
