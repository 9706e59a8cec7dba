-- Row and column count of each input table.
SELECT 'athlete_entries' AS "table", count(*) AS rows, 17 AS columns FROM athlete_entries
UNION ALL SELECT 'committees', count(*), 3 FROM committees
UNION ALL SELECT 'medal_changes', count(*), 8 FROM medal_changes
UNION ALL SELECT 'upload_batches', count(*), 4 FROM upload_batches
