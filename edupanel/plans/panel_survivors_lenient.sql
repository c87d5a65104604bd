-- Panel rows with each matching negative-decision flag (integer title years only), for
-- providers with a row in 2017, then masked.
WITH p AS ({panel_unmasked}),
k AS (
  SELECT prv, TRY_CAST(ref_year AS INTEGER) AS y, dec_negative
  FROM ({decision_negative_keys}) WHERE regexp_full_match(ref_year, '[0-9]+')
),
j AS (SELECT p.*, k.dec_negative FROM p LEFT JOIN k ON p.prv = k.prv AND p.ref_year = k.y),
s AS (SELECT * FROM j WHERE prv IN (SELECT prv FROM j WHERE ref_year = 2017))
SELECT * REPLACE (
  CASE WHEN ssr_all < 0.00001 THEN NULL ELSE ssr_all END AS ssr_all,
  CASE WHEN sessional_prop < 0.00001 OR sessional_prop > 0.99999 THEN NULL ELSE sessional_prop END AS sessional_prop
) FROM s
