-- The simple graph: resolved rows, no self-links, each undirected edge once
-- as (a, b) with a < b; and every triangle a < b < c listed once.
WITH s AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM coauthor_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM s e1
  JOIN s e2 ON e2.a = e1.b
  JOIN s e3 ON e3.a = e1.a AND e3.b = e2.b),
sdeg AS (
  SELECT node, count(*) AS degree FROM (SELECT a AS node FROM s UNION ALL SELECT b FROM s) GROUP BY node)
