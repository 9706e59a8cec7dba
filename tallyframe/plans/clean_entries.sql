-- Cleaned entries: one row per raw row, text trimmed of U+0020, numbers
-- parsed, region from the lookup with a team fallback, medal flags added.
SELECT
  e.id,
  trim(e.name, ' ') AS name,
  e.sex,
  CASE WHEN regexp_full_match(e.age, '-?[0-9]+(\.[0-9]+)?') THEN CAST(e.age AS DOUBLE) END AS age,
  CASE WHEN regexp_full_match(e.height, '-?[0-9]+(\.[0-9]+)?') THEN CAST(e.height AS DOUBLE) END AS height,
  CASE WHEN regexp_full_match(e.weight, '-?[0-9]+(\.[0-9]+)?') THEN CAST(e.weight AS DOUBLE) END AS weight,
  trim(e.team, ' ') AS team,
  trim(e.noc, ' ') AS noc,
  trim(e.games, ' ') AS games,
  CASE WHEN isfinite(TRY_CAST(trim(e.year, E' \t\r\n') AS DOUBLE))
        AND trunc(TRY_CAST(trim(e.year, E' \t\r\n') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
       THEN CAST(trunc(TRY_CAST(trim(e.year, E' \t\r\n') AS DOUBLE)) AS INTEGER) END AS year,
  trim(e.season, ' ') AS season,
  trim(e.city, ' ') AS city,
  trim(e.sport, ' ') AS sport,
  trim(e.event, ' ') AS event,
  coalesce(e.medal, 'None') AS medal,
  e.batch_id,
  e.loaded_at,
  coalesce(c.region, trim(e.team, ' ')) AS region_name,
  CASE WHEN coalesce(e.medal, 'None') IN ('Gold', 'Silver', 'Bronze') THEN 1 ELSE 0 END AS is_medalist,
  CASE WHEN e.medal = 'Gold' THEN 1 ELSE 0 END AS gold,
  CASE WHEN e.medal = 'Silver' THEN 1 ELSE 0 END AS silver,
  CASE WHEN e.medal = 'Bronze' THEN 1 ELSE 0 END AS bronze
FROM athlete_entries e
LEFT JOIN committees c ON c.noc = trim(e.noc, ' ')
