-- Staffing values masked as implausible, per year.
SELECT ref_year, count(*) AS "rows",
       count(*) FILTER (WHERE ssr_all < 0.00001) AS ssr_masked,
       count(*) FILTER (WHERE sessional_prop < 0.00001) AS sessional_low,
       count(*) FILTER (WHERE sessional_prop > 0.99999) AS sessional_high
FROM ({panel_unmasked}) GROUP BY ref_year
