WITH rows AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, link_id, paper_id, linked_at, loaded_at
  FROM coauthor_links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT a, b, count(DISTINCT link_id) AS links, count(DISTINCT paper_id) AS papers,
       min(linked_at) AS first_linked_at, max(linked_at) AS last_linked_at,
       min(loaded_at) AS first_loaded_at
FROM rows GROUP BY a, b
