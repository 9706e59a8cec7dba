-- Trimmed codes the lookup does not know.
SELECT trim(e.noc, ' ') AS noc, count(*) AS rows, count(DISTINCT e.id) AS athletes
FROM athlete_entries e
WHERE e.noc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM committees c WHERE c.noc = trim(e.noc, ' '))
GROUP BY 1
