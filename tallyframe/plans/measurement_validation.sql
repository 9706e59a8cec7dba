-- How the age, height and weight texts fare under the number rule.
WITH cells AS (
  SELECT 'age' AS "column", age AS v FROM athlete_entries
  UNION ALL SELECT 'height', height FROM athlete_entries
  UNION ALL SELECT 'weight', weight FROM athlete_entries
),
o AS (
  SELECT "column",
         CASE WHEN v IS NULL THEN 'missing' WHEN v = 'NA' THEN 'na_text'
              WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN 'parsed' ELSE 'rejected' END AS outcome
  FROM cells
),
grid AS (
  SELECT c."column", k.outcome
  FROM (VALUES ('age'), ('height'), ('weight')) c("column"),
       (VALUES ('parsed'), ('na_text'), ('missing'), ('rejected')) k(outcome)
)
SELECT g."column", g.outcome, count(o.outcome) AS rows
FROM grid g LEFT JOIN o ON o."column" = g."column" AND o.outcome = g.outcome
GROUP BY g."column", g.outcome
