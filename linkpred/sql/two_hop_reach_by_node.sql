-- prefix: coauthor_source_prefix graph_prefix
, sugg AS (SELECT u AS node, common FROM candidates UNION ALL SELECT v, common FROM candidates)
SELECT node, count(*) AS reach, max(common) AS best_common FROM sugg GROUP BY node
