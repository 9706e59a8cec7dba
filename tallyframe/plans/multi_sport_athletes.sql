-- Athletes with at least two distinct sports.
WITH entries AS ({{clean_entries}}),
g AS (SELECT id, list_sort(list(DISTINCT sport)) AS sports
      FROM entries WHERE id IS NOT NULL AND sport IS NOT NULL GROUP BY id)
SELECT id, sports, CAST(len(sports) AS INTEGER) AS sport_count FROM g WHERE len(sports) >= 2
