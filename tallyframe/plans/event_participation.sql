-- Per (sport, event, year): distinct athletes and regions, medal rows, rate.
WITH entries AS ({{clean_entries}}),
g AS (
  SELECT sport, event, year,
         count(DISTINCT id) AS num_athletes,
         count(DISTINCT region_name) AS num_countries,
         CAST(sum(is_medalist) AS INTEGER) AS medals_awarded
  FROM entries
  GROUP BY sport, event, year
)
SELECT sport, event, year, num_athletes, num_countries, medals_awarded,
       CASE WHEN num_athletes = 0 THEN NULL
            ELSE CAST(round(CAST(medals_awarded / num_athletes AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS medal_rate
FROM g
