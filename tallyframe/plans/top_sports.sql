-- The 15 sports with the most athlete appearances over events and years.
SELECT sport, CAST(sum(num_athletes) AS BIGINT) AS num_athletes
FROM ({{event_participation}})
GROUP BY sport
ORDER BY num_athletes DESC, sport ASC NULLS LAST
LIMIT 15
