-- prefix: coauthor_source_prefix graph_prefix
SELECT common, count(*) AS candidates FROM candidates GROUP BY common
