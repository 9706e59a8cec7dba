-- Medal tally per (year, season, region), ranked within (year, season).
WITH entries AS ({{clean_entries}}),
sums AS (
  SELECT year, season, region_name,
         CAST(sum(gold) AS INTEGER) AS gold,
         CAST(sum(silver) AS INTEGER) AS silver,
         CAST(sum(bronze) AS INTEGER) AS bronze
  FROM entries WHERE is_medalist = 1
  GROUP BY year, season, region_name
)
SELECT year, season, region_name, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(row_number() OVER (PARTITION BY year, season
            ORDER BY gold + silver + bronze DESC, gold DESC, region_name ASC NULLS LAST) AS INTEGER) AS rank
FROM sums
