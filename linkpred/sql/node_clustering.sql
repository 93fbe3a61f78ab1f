-- prefix: simple_graph_prefix
, corners AS (SELECT x AS node FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
per_node AS (SELECT node, count(*) AS triangles FROM corners GROUP BY node)
SELECT d.node, d.degree, coalesce(p.triangles, 0) AS triangles,
       CASE WHEN d.degree >= 2
            THEN CAST(2 AS DOUBLE) * coalesce(p.triangles, 0) / (d.degree * (d.degree - 1)) END AS clustering
FROM sdeg d LEFT JOIN per_node p ON p.node = d.node
