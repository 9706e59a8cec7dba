-- Known ages per sport: count, mean (2 places), youngest, oldest.
WITH entries AS ({{clean_entries}})
SELECT sport, count(age) AS known_ages,
       CASE WHEN count(age) > 0 THEN CAST(sign(sum(CAST(age AS DECIMAL(30, 8)))) * floor((abs(sum(CAST(age AS DECIMAL(30, 8)))) * 200 + count(age)) / (2 * count(age))) / 100 AS DOUBLE) END AS mean_age,
       min(age) AS min_age, max(age) AS max_age
FROM entries GROUP BY sport
