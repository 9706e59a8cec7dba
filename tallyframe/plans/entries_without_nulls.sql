-- Cleaned entries without rows lacking a required value.
SELECT * FROM ({{clean_entries}})
WHERE id IS NOT NULL AND name IS NOT NULL AND sex IS NOT NULL AND team IS NOT NULL
  AND noc IS NOT NULL AND year IS NOT NULL AND sport IS NOT NULL AND event IS NOT NULL
