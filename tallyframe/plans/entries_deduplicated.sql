-- Raw rows with exact repeats removed.
SELECT DISTINCT * FROM athlete_entries
