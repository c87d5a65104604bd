-- Provider-years each field dominates per year, with their mean dominant share.
WITH mix AS ({field_mix})
SELECT TRY_CAST(split_part(code_year, '-', -1) AS INTEGER) AS ref_year, primary_bfoe,
       count(*) AS provider_years, avg(primary_bfoe_prop) AS mean_prop
FROM mix GROUP BY 1, 2
