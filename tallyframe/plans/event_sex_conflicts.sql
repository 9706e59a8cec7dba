-- Rows whose sex contradicts the event's Men's or Women's label.
WITH r AS (SELECT trim(event, ' ') AS event, sex FROM athlete_entries)
SELECT event, sex, count(*) AS rows FROM r
WHERE ((contains(event, 'Men''s') OR contains(event, 'Men’s')) AND sex = 'F')
   OR ((contains(event, 'Women''s') OR contains(event, 'Women’s')) AND sex = 'M')
GROUP BY event, sex
