-- Six outcome rates side by side per overall-success row after 2012, in the literal outer-join form.
WITH o AS (SELECT provider_code, ref_year, code_year, success_rate AS success_all FROM success_rate_overall),
j AS (
  SELECT o.provider_code, o.ref_year, coalesce(o.code_year, d.code_year, i.code_year, ao.code_year, ad.code_year, ai.code_year) AS code_year,
         o.success_all, d.success_rate AS success_dom, i.success_rate AS success_int,
         ao.attrition_rate AS attrition_all, ad.attrition_rate AS attrition_dom, ai.attrition_rate AS attrition_int
  FROM o
  FULL OUTER JOIN success_rate_domestic d ON o.code_year = d.code_year
  FULL OUTER JOIN success_rate_international i ON coalesce(o.code_year, d.code_year) = i.code_year
  FULL OUTER JOIN attrition_rate_overall ao ON coalesce(o.code_year, d.code_year, i.code_year) = ao.code_year
  FULL OUTER JOIN attrition_rate_domestic ad ON coalesce(o.code_year, d.code_year, i.code_year, ao.code_year) = ad.code_year
  FULL OUTER JOIN attrition_rate_international ai ON coalesce(o.code_year, d.code_year, i.code_year, ao.code_year, ad.code_year) = ai.code_year
)
SELECT provider_code, ref_year, code_year, success_all, success_dom, success_int,
       attrition_all, attrition_dom, attrition_int
FROM j WHERE ref_year > 2012
