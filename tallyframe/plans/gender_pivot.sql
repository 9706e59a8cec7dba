-- Distinct F and M athletes per year side by side, zero-filled.
SELECT year,
       CAST(coalesce(sum(CASE WHEN sex = 'F' THEN athlete_count END), 0) AS BIGINT) AS F,
       CAST(coalesce(sum(CASE WHEN sex = 'M' THEN athlete_count END), 0) AS BIGINT) AS M
FROM ({{gender_participation}})
GROUP BY year
