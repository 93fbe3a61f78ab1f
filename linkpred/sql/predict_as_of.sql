-- prefix: as_of_source_prefix graph_prefix
SELECT u, v, common FROM candidates ORDER BY common DESC, u, v LIMIT 20
