-- Per (games, region): distinct events won in each colour.
WITH entries AS ({{clean_entries}}),
g AS (
  SELECT games, region_name,
         count(DISTINCT CASE WHEN gold = 1 THEN event END) AS gold,
         count(DISTINCT CASE WHEN silver = 1 THEN event END) AS silver,
         count(DISTINCT CASE WHEN bronze = 1 THEN event END) AS bronze
  FROM entries WHERE is_medalist = 1 AND event IS NOT NULL
  GROUP BY games, region_name
)
SELECT games, region_name, gold, silver, bronze, gold + silver + bronze AS total FROM g
