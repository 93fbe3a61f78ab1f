-- prefix: coauthor_source_prefix graph_prefix weights_prefix
SELECT u, v, preferential_attachment FROM features ORDER BY preferential_attachment DESC, u, v LIMIT 20
