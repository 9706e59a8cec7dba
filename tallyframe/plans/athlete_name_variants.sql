-- Ids recorded under at least two trimmed spellings of the name.
WITH g AS (SELECT id, list_sort(list(DISTINCT trim(name, ' '))) AS names
           FROM athlete_entries WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id)
SELECT id, names, CAST(len(names) AS INTEGER) AS variants FROM g WHERE len(names) >= 2
