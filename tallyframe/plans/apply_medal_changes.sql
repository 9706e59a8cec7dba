-- Cleaned entries with the ruling in force applied.
WITH entries AS ({{clean_entries}}),
w AS ({{rulings_in_force}}),
j AS (
  SELECT e.*, w.change_id,
         CASE WHEN w.change_id IS NOT NULL THEN coalesce(w.new_medal, 'None') ELSE e.medal END AS new_medal_text
  FROM entries e LEFT JOIN w ON w.athlete_id = e.id AND w.games = e.games AND w.event = e.event
)
SELECT id, name, sex, year, games, event, sport, region_name, new_medal_text AS medal,
       CASE WHEN new_medal_text IN ('Gold', 'Silver', 'Bronze') THEN 1 ELSE 0 END AS is_medalist,
       CASE WHEN new_medal_text = 'Gold' THEN 1 ELSE 0 END AS gold,
       CASE WHEN new_medal_text = 'Silver' THEN 1 ELSE 0 END AS silver,
       CASE WHEN new_medal_text = 'Bronze' THEN 1 ELSE 0 END AS bronze,
       change_id
FROM j
