-- Per games: first and last arrival, rows, late rows and the longest delay.
WITH r AS (SELECT trim(games, ' ') AS games, loaded_at FROM athlete_entries),
f AS (SELECT games, min(loaded_at) AS first_load, max(loaded_at) AS last_load FROM r GROUP BY games)
SELECT f.games, f.first_load, f.last_load, count(*) AS rows,
       count(*) FILTER (WHERE r.loaded_at > f.first_load + INTERVAL 7 DAY) AS late_rows,
       (epoch_us(f.last_load) - epoch_us(f.first_load)) / 86400000000.0 AS max_delay_days
FROM r JOIN f ON r.games IS NOT DISTINCT FROM f.games
GROUP BY f.games, f.first_load, f.last_load
