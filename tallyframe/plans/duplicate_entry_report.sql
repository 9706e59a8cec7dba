-- Raw rows occurring at least twice, with their number of copies.
SELECT *, count(*) AS copies FROM athlete_entries GROUP BY ALL HAVING count(*) >= 2
