-- Per raw column: nulls, NA markers, padded values, distinct values.
SELECT 'id' AS "column",
       count(*) - count(id) AS nulls,
       count(*) FILTER (WHERE CAST(id AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(id AS VARCHAR), ' ') <> CAST(id AS VARCHAR)) AS padded,
       count(DISTINCT id) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'name' AS "column",
       count(*) - count(name) AS nulls,
       count(*) FILTER (WHERE CAST(name AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(name AS VARCHAR), ' ') <> CAST(name AS VARCHAR)) AS padded,
       count(DISTINCT name) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'sex' AS "column",
       count(*) - count(sex) AS nulls,
       count(*) FILTER (WHERE CAST(sex AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(sex AS VARCHAR), ' ') <> CAST(sex AS VARCHAR)) AS padded,
       count(DISTINCT sex) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'age' AS "column",
       count(*) - count(age) AS nulls,
       count(*) FILTER (WHERE CAST(age AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(age AS VARCHAR), ' ') <> CAST(age AS VARCHAR)) AS padded,
       count(DISTINCT age) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'height' AS "column",
       count(*) - count(height) AS nulls,
       count(*) FILTER (WHERE CAST(height AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(height AS VARCHAR), ' ') <> CAST(height AS VARCHAR)) AS padded,
       count(DISTINCT height) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'weight' AS "column",
       count(*) - count(weight) AS nulls,
       count(*) FILTER (WHERE CAST(weight AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(weight AS VARCHAR), ' ') <> CAST(weight AS VARCHAR)) AS padded,
       count(DISTINCT weight) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'team' AS "column",
       count(*) - count(team) AS nulls,
       count(*) FILTER (WHERE CAST(team AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(team AS VARCHAR), ' ') <> CAST(team AS VARCHAR)) AS padded,
       count(DISTINCT team) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'noc' AS "column",
       count(*) - count(noc) AS nulls,
       count(*) FILTER (WHERE CAST(noc AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(noc AS VARCHAR), ' ') <> CAST(noc AS VARCHAR)) AS padded,
       count(DISTINCT noc) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'games' AS "column",
       count(*) - count(games) AS nulls,
       count(*) FILTER (WHERE CAST(games AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(games AS VARCHAR), ' ') <> CAST(games AS VARCHAR)) AS padded,
       count(DISTINCT games) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'year' AS "column",
       count(*) - count(year) AS nulls,
       count(*) FILTER (WHERE CAST(year AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(year AS VARCHAR), ' ') <> CAST(year AS VARCHAR)) AS padded,
       count(DISTINCT year) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'season' AS "column",
       count(*) - count(season) AS nulls,
       count(*) FILTER (WHERE CAST(season AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(season AS VARCHAR), ' ') <> CAST(season AS VARCHAR)) AS padded,
       count(DISTINCT season) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'city' AS "column",
       count(*) - count(city) AS nulls,
       count(*) FILTER (WHERE CAST(city AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(city AS VARCHAR), ' ') <> CAST(city AS VARCHAR)) AS padded,
       count(DISTINCT city) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'sport' AS "column",
       count(*) - count(sport) AS nulls,
       count(*) FILTER (WHERE CAST(sport AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(sport AS VARCHAR), ' ') <> CAST(sport AS VARCHAR)) AS padded,
       count(DISTINCT sport) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'event' AS "column",
       count(*) - count(event) AS nulls,
       count(*) FILTER (WHERE CAST(event AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(event AS VARCHAR), ' ') <> CAST(event AS VARCHAR)) AS padded,
       count(DISTINCT event) AS distinct_values
FROM athlete_entries
UNION ALL
SELECT 'medal' AS "column",
       count(*) - count(medal) AS nulls,
       count(*) FILTER (WHERE CAST(medal AS VARCHAR) = 'NA') AS na_text,
       count(*) FILTER (WHERE trim(CAST(medal AS VARCHAR), ' ') <> CAST(medal AS VARCHAR)) AS padded,
       count(DISTINCT medal) AS distinct_values
FROM athlete_entries
