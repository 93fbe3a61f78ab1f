-- prefix: coauthor_source_prefix graph_prefix
SELECT degree, count(*) AS nodes FROM deg GROUP BY degree
