-- Athletes with at least two distinct codes, and the code of their earliest year.
WITH entries AS ({{clean_entries}}),
g AS (SELECT id, list_sort(list(DISTINCT noc)) AS codes
      FROM entries WHERE id IS NOT NULL AND noc IS NOT NULL GROUP BY id),
f AS (SELECT id, arg_min(noc, (year, noc)) AS first_code
      FROM entries WHERE id IS NOT NULL AND noc IS NOT NULL AND year IS NOT NULL GROUP BY id)
SELECT g.id, g.codes, CAST(len(g.codes) AS INTEGER) AS code_count, f.first_code
FROM g LEFT JOIN f ON f.id = g.id
WHERE len(g.codes) >= 2
