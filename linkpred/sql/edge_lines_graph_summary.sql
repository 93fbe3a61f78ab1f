-- prefix: edge_lines_source_prefix graph_prefix
SELECT (SELECT count(*) FROM edge_lines) AS lines,
       (SELECT count(*) FROM deg) AS nodes,
       (SELECT count(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM valid)) AS edges,
       (SELECT count(DISTINCT src) FROM valid WHERE src = dst) AS self_loops,
       (SELECT max(degree) FROM deg) AS max_degree,
       (SELECT count(*) FROM hops) AS two_hop,
       (SELECT count(*) FROM candidates) AS candidates
