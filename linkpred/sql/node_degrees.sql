-- prefix: coauthor_source_prefix graph_prefix
, ends AS (SELECT src AS node, dst AS nbr FROM valid
           UNION ALL SELECT dst, src FROM valid WHERE src <> dst)
SELECT node, count(DISTINCT nbr) AS degree, bool_or(node = nbr) AS has_self_link, count(*) AS rows
FROM ends GROUP BY node
