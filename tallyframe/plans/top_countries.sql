-- The 100 regions with the most medals of all time.
SELECT region_name, CAST(sum(total) AS BIGINT) AS total_medals_all_time
FROM ({{medal_tally}})
GROUP BY region_name
ORDER BY total_medals_all_time DESC, region_name ASC NULLS LAST
LIMIT 100
