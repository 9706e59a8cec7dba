-- Per region: distinct athletes, medal rows and medal rows per athlete.
WITH entries AS ({{clean_entries}}),
g AS (
  SELECT region_name, count(DISTINCT id) AS athletes, CAST(sum(is_medalist) AS BIGINT) AS medal_rows
  FROM entries GROUP BY region_name
)
SELECT region_name, athletes, medal_rows,
       CASE WHEN athletes = 0 THEN NULL
            ELSE CAST(round(CAST(medal_rows / athletes AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS medals_per_athlete
FROM g
