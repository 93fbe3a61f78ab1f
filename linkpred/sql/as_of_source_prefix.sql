-- Feed rows with both ends resolved that were loaded before 2022-01-01 UTC.
WITH valid AS (
  SELECT src, dst FROM coauthor_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND loaded_at < TIMESTAMP '2022-01-01 00:00:00'),
