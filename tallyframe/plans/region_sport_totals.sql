-- Medal rows per (region, sport) that occurs.
WITH entries AS ({{clean_entries}})
SELECT region_name, sport, CAST(sum(is_medalist) AS BIGINT) AS total_medals
FROM entries
GROUP BY region_name, sport
