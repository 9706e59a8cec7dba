-- Medal tally per (year, region) after rulings are applied.
WITH sums AS (
  SELECT year, region_name,
         CAST(sum(gold) AS INTEGER) AS gold, CAST(sum(silver) AS INTEGER) AS silver,
         CAST(sum(bronze) AS INTEGER) AS bronze
  FROM ({{apply_medal_changes}}) WHERE is_medalist = 1
  GROUP BY year, region_name
)
SELECT year, region_name, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(row_number() OVER (PARTITION BY year
            ORDER BY gold + silver + bronze DESC, gold DESC, region_name ASC NULLS LAST) AS INTEGER) AS rank
FROM sums
