-- prefix: coauthor_source_prefix graph_prefix
, top AS (SELECT common, union_size, jaccard FROM scored ORDER BY jaccard DESC, u, v LIMIT 20),
kth AS (SELECT common AS tc, union_size AS tu FROM top ORDER BY jaccard ASC LIMIT 1)
SELECT u, v, common, union_size, jaccard FROM scored
WHERE common * (SELECT tu FROM kth) >= (SELECT tc FROM kth) * union_size
