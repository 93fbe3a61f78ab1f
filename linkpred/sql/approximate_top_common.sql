-- prefix: coauthor_source_prefix graph_prefix
SELECT CAST(row_number() OVER (ORDER BY common DESC, u, v) AS INTEGER) AS rank, u, v, common
FROM candidates ORDER BY common DESC, u, v LIMIT 20
