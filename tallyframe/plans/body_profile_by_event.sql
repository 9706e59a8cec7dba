-- Known heights and weights per (sport, event, sex) and their means.
WITH entries AS ({{clean_entries}})
SELECT sport, event, sex,
       count(height) AS heights,
       CASE WHEN count(height) > 0 THEN CAST(sign(sum(CAST(height AS DECIMAL(30, 8)))) * floor((abs(sum(CAST(height AS DECIMAL(30, 8)))) * 200 + count(height)) / (2 * count(height))) / 100 AS DOUBLE) END AS mean_height,
       count(weight) AS weights,
       CASE WHEN count(weight) > 0 THEN CAST(sign(sum(CAST(weight AS DECIMAL(30, 8)))) * floor((abs(sum(CAST(weight AS DECIMAL(30, 8)))) * 200 + count(weight)) / (2 * count(weight))) / 100 AS DOUBLE) END AS mean_weight
FROM entries GROUP BY sport, event, sex
