-- Dominant-sport rows of the first 20 regions of the all-time ranking.
WITH leaders AS (
  SELECT region_name FROM ({{top_countries}})
  ORDER BY total_medals_all_time DESC, region_name ASC NULLS LAST
  LIMIT 20
)
SELECT d.* FROM ({{dominant_sport}}) d
WHERE EXISTS (SELECT 1 FROM leaders l WHERE l.region_name IS NOT DISTINCT FROM d.region_name)
