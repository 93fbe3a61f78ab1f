-- Training rows: resolved, dated before 2023-01-01 UTC.
WITH valid AS (
  SELECT src, dst FROM coauthor_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND linked_at IS NOT NULL
    AND linked_at < TIMESTAMP '2023-01-01 00:00:00'),
