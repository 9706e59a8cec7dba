-- Running all-time medal total of each region, year by year.
SELECT region_name, year, total,
       CAST(sum(total) OVER (PARTITION BY region_name ORDER BY year
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM ({{medal_tally}}) WHERE year IS NOT NULL
