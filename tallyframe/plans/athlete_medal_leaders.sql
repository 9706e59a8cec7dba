-- The 100 athletes with the most medal rows.
WITH entries AS ({{clean_entries}}),
sums AS (
  SELECT id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
         CAST(sum(bronze) AS BIGINT) AS bronze
  FROM entries WHERE id IS NOT NULL GROUP BY id
),
totals AS (SELECT *, gold + silver + bronze AS total FROM sums WHERE gold + silver + bronze > 0)
SELECT id, gold, silver, bronze, total,
       CAST(row_number() OVER (ORDER BY total DESC, gold DESC, id ASC) AS INTEGER) AS position
FROM totals
QUALIFY position <= 100
