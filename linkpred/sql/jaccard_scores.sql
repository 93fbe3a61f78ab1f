-- prefix: coauthor_source_prefix graph_prefix
SELECT u, v, common, union_size, jaccard FROM scored
