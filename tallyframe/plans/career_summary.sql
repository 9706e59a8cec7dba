-- Career per (id, name, sex): medals, mean age (half up, 2 places), years.
WITH entries AS ({{clean_entries}})
SELECT id, name, sex,
       CAST(sum(is_medalist) AS INTEGER) AS total_medals,
       CAST(sum(gold) AS INTEGER) AS gold,
       CAST(sum(silver) AS INTEGER) AS silver,
       CAST(sum(bronze) AS INTEGER) AS bronze,
       CASE WHEN count(age) > 0 THEN CAST(sign(sum(CAST(age AS DECIMAL(30, 8)))) * floor((abs(sum(CAST(age AS DECIMAL(30, 8)))) * 200 + count(age)) / (2 * count(age))) / 100 AS DOUBLE) END AS avg_age_at_comp,
       min(year) AS first_year,
       max(year) AS last_year,
       count(DISTINCT year) AS num_appearances
FROM entries
GROUP BY id, name, sex
