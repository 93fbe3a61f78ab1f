-- prefix: coauthor_source_prefix graph_prefix weights_prefix
SELECT u, v, common, cosine FROM features ORDER BY cosine DESC, u, v LIMIT 20
