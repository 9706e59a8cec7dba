-- The winning ruling of each (athlete_id, games, event), copies counted once.
WITH r AS (SELECT DISTINCT change_id, athlete_id, trim(games, ' ') AS games, trim(event, ' ') AS event,
                  new_medal, decided_at FROM medal_changes)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY athlete_id, games, event ORDER BY decided_at DESC, change_id DESC) = 1
