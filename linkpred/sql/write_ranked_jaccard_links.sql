-- prefix: coauthor_source_prefix graph_prefix
SELECT CAST(row_number() OVER (ORDER BY jaccard DESC, u, v) AS INTEGER) AS rank,
       concat('(', CAST(jaccard AS VARCHAR), ', (', u, ', ', v, '))') AS value
FROM scored ORDER BY jaccard DESC, u, v LIMIT 20
