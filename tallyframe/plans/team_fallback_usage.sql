-- Rows per (code, team) whose region came from the team label.
SELECT trim(e.noc, ' ') AS noc, trim(e.team, ' ') AS team, count(*) AS rows
FROM athlete_entries e
WHERE NOT EXISTS (SELECT 1 FROM committees c WHERE c.noc = trim(e.noc, ' ') AND c.region IS NOT NULL)
GROUP BY 1, 2
