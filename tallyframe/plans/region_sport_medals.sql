-- Medal rows per (region, sport) and the sport's share of the region's medals.
WITH p AS ({{region_sport_totals}}),
s AS (SELECT *, sum(total_medals) OVER (PARTITION BY region_name) AS region_sum FROM p)
SELECT region_name, sport, total_medals,
       CASE WHEN region_sum = 0 THEN NULL
            ELSE CAST(round(CAST(total_medals / region_sum AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS share
FROM s
