-- prefix: components_prefix
, edges AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM valid),
per_comp AS (
  SELECT c.component, count(*) AS edges FROM edges e JOIN comp c ON c.node = e.a GROUP BY c.component)
SELECT c.component, count(*) AS nodes, coalesce(max(p.edges), 0) AS edges
FROM comp c LEFT JOIN per_comp p ON p.component = c.component
GROUP BY c.component
