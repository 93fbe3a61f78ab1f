-- prefix: coauthor_source_prefix graph_prefix
, own AS (
  SELECT DISTINCT author_id, field FROM (SELECT author_id, unnest(fields) AS field FROM authors)
  WHERE field IS NOT NULL),
same AS (
  SELECT u, v, count(DISTINCT via) AS same_field
  FROM hops
  JOIN own a ON a.author_id = u
  JOIN own b ON b.author_id = v AND b.field = a.field
  JOIN own c ON c.author_id = via AND c.field = a.field
  GROUP BY u, v)
SELECT u, v, common, coalesce(same_field, 0) AS same_field, common + coalesce(same_field, 0) AS score
FROM candidates LEFT JOIN same USING (u, v)
ORDER BY score DESC, u, v LIMIT 20
