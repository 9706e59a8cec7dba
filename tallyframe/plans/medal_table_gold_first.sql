-- Per (games, region) medal table ranked by gold, silver, bronze; ties share a rank.
WITH entries AS ({{clean_entries}}),
sums AS (
  SELECT games, region_name,
         CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
         CAST(sum(bronze) AS BIGINT) AS bronze
  FROM entries WHERE is_medalist = 1 GROUP BY games, region_name
)
SELECT games, region_name, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(rank() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM sums
