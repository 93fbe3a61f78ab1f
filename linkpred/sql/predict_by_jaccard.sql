-- prefix: coauthor_source_prefix graph_prefix
SELECT u, v, jaccard FROM scored ORDER BY jaccard DESC, u, v LIMIT 20
