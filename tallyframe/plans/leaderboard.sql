-- The first 15 regions of the all-time ranking.
SELECT * FROM ({{top_countries}})
ORDER BY total_medals_all_time DESC, region_name ASC NULLS LAST
LIMIT 15
