-- Share of female athletes per (sport, year).
WITH entries AS ({{clean_entries}}),
g AS (SELECT sport, year, count(DISTINCT id) AS athletes,
             count(DISTINCT CASE WHEN sex = 'F' THEN id END) AS female
      FROM entries GROUP BY sport, year)
SELECT sport, year, athletes, female,
       CASE WHEN athletes = 0 THEN NULL
            ELSE CAST(round(CAST(female / athletes AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS female_share
FROM g
