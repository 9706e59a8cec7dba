-- Per ruling: matched entry rows, whether in force, and its superseder.
WITH r AS (SELECT DISTINCT change_id, athlete_id, trim(games, ' ') AS games, trim(event, ' ') AS event,
                  decided_at FROM medal_changes),
k AS (SELECT id AS athlete_id, trim(games, ' ') AS games, trim(event, ' ') AS event, count(*) AS n
      FROM athlete_entries GROUP BY ALL),
ranked AS (
  SELECT r.*,
         row_number() OVER (PARTITION BY athlete_id, games, event ORDER BY decided_at DESC, change_id DESC) AS pos,
         first(change_id) OVER (PARTITION BY athlete_id, games, event ORDER BY decided_at DESC, change_id DESC) AS winner
  FROM r
)
SELECT ranked.change_id, ranked.athlete_id, CAST(coalesce(k.n, 0) AS BIGINT) AS matched_rows,
       coalesce(k.n, 0) > 0 AND pos = 1 AS in_force,
       CASE WHEN coalesce(k.n, 0) > 0 AND pos > 1 THEN winner END AS superseded_by
FROM ranked LEFT JOIN k ON k.athlete_id = ranked.athlete_id AND k.games = ranked.games AND k.event = ranked.event
