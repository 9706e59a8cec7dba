-- Each athlete's longest run of consecutive Games of one season.
WITH entries AS ({{clean_entries}}),
a AS (SELECT DISTINCT id, season, year FROM entries
      WHERE id IS NOT NULL AND year IS NOT NULL AND season IN ('Summer', 'Winter')),
cal AS (SELECT season, year, row_number() OVER (PARTITION BY season ORDER BY year) AS pos
        FROM (SELECT DISTINCT season, year FROM a)),
p AS (SELECT a.id, a.season, a.year, cal.pos - row_number() OVER (PARTITION BY a.id, a.season ORDER BY cal.pos) AS island
      FROM a JOIN cal USING (season, year)),
r AS (SELECT id, season, CAST(count(*) AS INTEGER) AS best_streak, max(year) AS streak_end
      FROM p GROUP BY id, season, island)
SELECT id, best_streak, season, streak_end FROM r
QUALIFY row_number() OVER (PARTITION BY id ORDER BY best_streak DESC, season ASC, streak_end DESC) = 1
