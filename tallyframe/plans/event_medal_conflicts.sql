-- Events of a Games where one medal colour went to more than one region.
WITH entries AS ({{clean_entries}}),
g AS (
  SELECT games, event,
         count(DISTINCT CASE WHEN gold = 1 THEN region_name END) AS gold_regions,
         count(DISTINCT CASE WHEN silver = 1 THEN region_name END) AS silver_regions,
         count(DISTINCT CASE WHEN bronze = 1 THEN region_name END) AS bronze_regions
  FROM entries WHERE is_medalist = 1 AND games IS NOT NULL AND event IS NOT NULL
  GROUP BY games, event
)
SELECT * FROM g WHERE gold_regions > 1 OR silver_regions > 1 OR bronze_regions > 1
