-- Feed rows with both ends resolved, copies included.
WITH valid AS (
  SELECT src, dst FROM coauthor_links WHERE src IS NOT NULL AND dst IS NOT NULL),
