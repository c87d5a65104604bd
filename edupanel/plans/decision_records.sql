-- Kept regulator decisions with provider, year text, stripped type and keyword flags.
WITH d AS (
  SELECT nullif(regexp_extract(Title, '(?s)^(.*[^\s\p{Z}\x{85}])(?:[\s\p{Z}\x{85}]+[^\s\p{Z}\x{85}]+){3}[\s\p{Z}\x{85}]*$', 1), '') AS head, nullif(regexp_extract(Title, '[^\s\p{Z}\x{85}]+', 0), '') AS first_tok, nullif(regexp_extract(Title, '([^\s\p{Z}\x{85}]+)[\s\p{Z}\x{85}]*$', 1), '') AS Year, Text, CourseID, Type,
         regexp_replace(DecisionType, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DecisionType, regexp_replace(ProviderID, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS prv
  FROM regulator_decisions
),
k AS (
  SELECT coalesce(head, first_tok) AS Description, * FROM d
),
kept AS (
  SELECT * FROM k
  WHERE Description IS NOT NULL AND NOT regexp_matches(Description, 'Exten|exten')
    AND Type = 'Decision'
    AND DecisionType IN ('Registration', 'Re-registration', 'Accreditation', 'Re-accreditation')
),
f AS (
  SELECT prv, Year AS ref_year, DecisionType,
         regexp_matches(Description, 'reject|Reject|not|Not|Cancel r|cancel r|Cancel a|cancel a')
           OR coalesce(regexp_matches(CourseID, 'reject|Reject'), false) AS dec_rejected,
         CASE WHEN Text IS NULL THEN false ELSE regexp_matches(Text, 'ondition') OR coalesce(regexp_matches(Description, 'ondition'), false) END AS dec_condition,
         regexp_matches(Text, 'staff ratio|SSR') AS dec_staff_ratio,
         regexp_matches(Text, 'essional|asual') AS dec_sessional,
         regexp_matches(Text, 'ttrition') AS dec_attrition,
         regexp_matches(Text, 'uccess|rogress') AS dec_progress
  FROM kept
)
SELECT *, dec_condition OR dec_rejected AS dec_negative FROM f
