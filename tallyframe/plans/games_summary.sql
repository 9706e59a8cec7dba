-- One summary row per games value.
WITH entries AS ({{clean_entries}})
SELECT games, count(*) AS entries, count(DISTINCT id) AS athletes,
       count(DISTINCT CASE WHEN sex = 'F' THEN id END) AS female_athletes,
       count(DISTINCT region_name) AS regions, count(DISTINCT sport) AS sports,
       count(DISTINCT event) AS events, count(DISTINCT city) AS cities,
       CAST(sum(is_medalist) AS BIGINT) AS medal_rows
FROM entries GROUP BY games
