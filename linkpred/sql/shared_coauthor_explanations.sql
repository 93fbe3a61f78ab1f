-- prefix: coauthor_source_prefix graph_prefix
, top AS (SELECT u, v, common FROM candidates ORDER BY common DESC, u, v LIMIT 20),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY common DESC, u, v) AS INTEGER) AS rank FROM top)
SELECT r.rank, r.u, r.v, r.common, list(h.via ORDER BY h.via) AS shared
FROM ranked r JOIN hops h ON h.u = r.u AND h.v = r.v
GROUP BY r.rank, r.u, r.v, r.common
