-- prefix: coauthor_source_prefix graph_prefix weights_prefix
SELECT u, v, common, resource_allocation FROM features ORDER BY resource_allocation DESC, u, v LIMIT 20
