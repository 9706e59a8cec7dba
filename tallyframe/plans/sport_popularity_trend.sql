-- Distinct athletes and entries per (year, sport), ranked within the year.
WITH entries AS ({{clean_entries}}),
g AS (SELECT year, sport, count(DISTINCT id) AS athletes, count(*) AS entries
      FROM entries WHERE year IS NOT NULL GROUP BY year, sport)
SELECT year, sport, athletes, entries,
       CAST(rank() OVER (PARTITION BY year ORDER BY athletes DESC) AS INTEGER) AS rank
FROM g
