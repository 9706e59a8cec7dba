-- Per year: medal rows, medal-winning regions, share of the ten leading regions.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC) AS pos
           FROM ({{medal_tally}}) WHERE year IS NOT NULL),
g AS (SELECT year, CAST(sum(total) AS BIGINT) AS medals, count(*) AS regions,
             sum(CASE WHEN pos <= 10 THEN total END) AS top
      FROM t GROUP BY year)
SELECT year, medals, regions,
       CASE WHEN medals = 0 THEN NULL
            ELSE CAST(round(CAST(top / medals AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS top10_share
FROM g
