-- prefix: coauthor_source_prefix graph_prefix
, kth AS (SELECT min(common) AS t FROM (SELECT common FROM candidates ORDER BY common DESC, u, v LIMIT 20)),
chosen AS (SELECT * FROM candidates WHERE common >= (SELECT t FROM kth))
SELECT u, v, common, CAST(dense_rank() OVER (ORDER BY common DESC) AS INTEGER) AS dense_rank FROM chosen
