-- Each region's sport with the most medal rows, regions without medals kept.
SELECT region_name, sport, total_medals
FROM ({{region_sport_totals}})
QUALIFY row_number() OVER (PARTITION BY region_name
                           ORDER BY total_medals DESC, sport ASC NULLS LAST) = 1
