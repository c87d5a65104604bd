-- Providers with a panel row in 2017: their number of panel years and first year.
WITH p AS ({panel_all})
SELECT prv, count(DISTINCT ref_year) AS years, min(ref_year) AS first_year
FROM p WHERE prv IN (SELECT prv FROM p WHERE ref_year = 2017)
GROUP BY prv
