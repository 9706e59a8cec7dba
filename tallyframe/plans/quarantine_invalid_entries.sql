-- Raw rows failing a validation rule, with every failed label in rule order.
WITH r AS (
  SELECT e.*,
         list_filter([
           CASE WHEN id IS NULL THEN 'missing_id' END,
           CASE WHEN NOT coalesce(isfinite(TRY_CAST(trim(year, E' \t\r\n') AS DOUBLE))
                          AND trunc(TRY_CAST(trim(year, E' \t\r\n') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647, FALSE)
                THEN 'bad_year' END,
           CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'missing_name' END,
           CASE WHEN coalesce(trim(team, ' '), '') = '' THEN 'missing_team' END,
           CASE WHEN coalesce(trim(noc, ' '), '') = '' THEN 'missing_noc' END,
           CASE WHEN coalesce(trim(sport, ' '), '') = '' THEN 'missing_sport' END,
           CASE WHEN coalesce(trim(event, ' '), '') = '' THEN 'missing_event' END,
           CASE WHEN sex IS NULL OR sex NOT IN ('F', 'M') THEN 'bad_sex' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM athlete_entries e
)
SELECT * FROM r WHERE len(reasons) > 0
