-- prefix: coauthor_source_prefix graph_prefix
, sugg AS (SELECT u AS node, v AS suggestion, common FROM candidates UNION ALL SELECT v, u, common FROM candidates),
ranked AS (
  SELECT node, CAST(row_number() OVER (PARTITION BY node ORDER BY common DESC, suggestion) AS INTEGER) AS rank,
         suggestion, common
  FROM sugg)
SELECT node, rank, suggestion, common FROM ranked WHERE rank <= 10
