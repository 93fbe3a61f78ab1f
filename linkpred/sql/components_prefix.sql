-- Reachability closure from every node; a component is named by its smallest id.
WITH RECURSIVE valid AS (
  SELECT src, dst FROM coauthor_links WHERE src IS NOT NULL AND dst IS NOT NULL),
sym AS (SELECT src, dst FROM valid UNION SELECT dst, src FROM valid),
nodes AS (SELECT DISTINCT src AS node FROM sym),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, s.dst FROM reach r JOIN sym s ON s.src = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
