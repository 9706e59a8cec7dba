-- Year and Games of each region's first medal.
WITH entries AS ({{clean_entries}}),
m AS (SELECT * FROM entries WHERE is_medalist = 1 AND year IS NOT NULL),
f AS (SELECT region_name, min(year) AS first_year FROM m GROUP BY region_name)
SELECT f.region_name, f.first_year, min(m.games) AS first_games, count(*) AS medals_that_year
FROM f JOIN m ON m.region_name IS NOT DISTINCT FROM f.region_name AND m.year = f.first_year
GROUP BY f.region_name, f.first_year
