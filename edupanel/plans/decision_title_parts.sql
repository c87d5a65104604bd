-- Title description (all but the last three tokens), last token and that token as a year.
WITH t AS (
  SELECT Title, nullif(regexp_extract(Title, '(?s)^(.*[^\s\p{Z}\x{85}])(?:[\s\p{Z}\x{85}]+[^\s\p{Z}\x{85}]+){3}[\s\p{Z}\x{85}]*$', 1), '') AS head, nullif(regexp_extract(Title, '[^\s\p{Z}\x{85}]+', 0), '') AS first_tok, nullif(regexp_extract(Title, '([^\s\p{Z}\x{85}]+)[\s\p{Z}\x{85}]*$', 1), '') AS title_year
  FROM regulator_decisions
)
SELECT Title, coalesce(head, first_tok) AS description, title_year,
       CASE WHEN regexp_full_match(title_year, '[0-9]+') THEN TRY_CAST(title_year AS INTEGER) END AS ref_year
FROM t
