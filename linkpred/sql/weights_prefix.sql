, weighted AS (
  SELECT h.u, h.v,
         CAST(sum(CAST(1.0 / ln(d.degree) AS DECIMAL(18, 15))) AS DOUBLE) AS adamic_adar,
         CAST(sum(CAST(1.0 / d.degree AS DECIMAL(18, 15))) AS DOUBLE) AS resource_allocation
  FROM hops h JOIN deg d ON d.node = h.via GROUP BY h.u, h.v),
features AS (
  SELECT c.u, c.v, du.degree AS deg_u, dv.degree AS deg_v, c.common, s.union_size, s.jaccard,
         w.adamic_adar, w.resource_allocation,
         CAST(c.common AS DOUBLE) / sqrt(CAST(du.degree AS DOUBLE) * dv.degree) AS cosine,
         CAST(2 AS DOUBLE) * c.common / (du.degree + dv.degree) AS sorensen,
         CAST(c.common AS DOUBLE) / least(du.degree, dv.degree) AS hub_promoted,
         du.degree * dv.degree AS preferential_attachment
  FROM candidates c
  JOIN deg du ON du.node = c.u JOIN deg dv ON dv.node = c.v
  JOIN scored s ON s.u = c.u AND s.v = c.v
  JOIN weighted w ON w.u = c.u AND w.v = c.v)
