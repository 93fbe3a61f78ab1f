-- prefix: coauthor_source_prefix graph_prefix weights_prefix
SELECT u, v, common, adamic_adar FROM features ORDER BY adamic_adar DESC, u, v LIMIT 20
