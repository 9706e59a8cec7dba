-- Each region's yearly total averaged with its two previous medal-winning years.
SELECT region_name, year, total,
       CAST(round(CAST(avg(total) OVER (PARTITION BY region_name ORDER BY year
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS moving_avg
FROM ({{medal_tally}}) WHERE year IS NOT NULL
