-- Yearly totals of the first 6 regions of the all-time ranking.
WITH leaders AS (
  SELECT region_name FROM ({{top_countries}})
  ORDER BY total_medals_all_time DESC, region_name ASC NULLS LAST
  LIMIT 6
)
SELECT t.year, t.region_name, CAST(sum(t.total) AS BIGINT) AS total
FROM ({{medal_tally}}) t
WHERE EXISTS (SELECT 1 FROM leaders l WHERE l.region_name IS NOT DISTINCT FROM t.region_name)
GROUP BY t.year, t.region_name
