-- Athletes who competed for more than one region, one row per (id, region).
WITH entries AS ({{clean_entries}}),
g AS (SELECT id, region_name, min(year) AS first_year, max(year) AS last_year, count(*) AS entries
      FROM entries WHERE id IS NOT NULL AND region_name IS NOT NULL GROUP BY id, region_name)
SELECT * FROM g QUALIFY count(*) OVER (PARTITION BY id) >= 2
