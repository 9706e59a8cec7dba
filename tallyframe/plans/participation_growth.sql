-- Distinct athletes per (region, year) with the change from the previous year.
WITH entries AS ({{clean_entries}}),
g AS (SELECT region_name, year, count(DISTINCT id) AS athletes
      FROM entries WHERE year IS NOT NULL GROUP BY region_name, year)
SELECT region_name, year, athletes,
       lag(year) OVER (PARTITION BY region_name ORDER BY year) AS prev_year,
       athletes - lag(athletes) OVER (PARTITION BY region_name ORDER BY year) AS change
FROM g
