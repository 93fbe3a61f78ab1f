-- prefix: coauthor_source_prefix graph_prefix
, fan AS (SELECT node, degree, degree * (degree - 1) // 2 AS fanout FROM deg)
SELECT node, degree, fanout, CAST(fanout AS DOUBLE) / (SELECT sum(fanout) FROM fan) AS share
FROM fan ORDER BY fanout DESC, node LIMIT 100
