-- prefix: coauthor_source_prefix graph_prefix
SELECT src, dst FROM adj
