-- Distinct ids per (year, sex), sex as delivered.
WITH entries AS ({{clean_entries}})
SELECT year, sex, count(DISTINCT id) AS athlete_count
FROM entries
GROUP BY year, sex
ORDER BY year ASC NULLS LAST, sex ASC NULLS LAST
