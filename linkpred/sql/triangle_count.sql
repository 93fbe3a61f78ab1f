-- prefix: simple_graph_prefix
, totals AS (
  SELECT (SELECT count(*) FROM tri) AS triangles,
         (SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) FROM sdeg) AS wedges)
SELECT triangles, wedges,
       CASE WHEN wedges > 0 THEN CAST(3 AS DOUBLE) * triangles / wedges END AS transitivity
FROM totals
