WITH years AS (SELECT range AS year FROM range(2016, 2025)),
dated AS (
  SELECT src, dst, linked_at FROM coauthor_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND linked_at IS NOT NULL),
valid AS (
  SELECT y.year, d.src, d.dst FROM years y
  JOIN dated d ON d.linked_at < make_timestamp(y.year, 1, 1, 0, 0, 0)),
adj AS (SELECT year, src, dst FROM valid UNION SELECT year, dst, src FROM valid),
hops AS (
  SELECT a.year, a.dst AS u, b.dst AS v FROM adj a
  JOIN adj b ON a.year = b.year AND a.src = b.src AND a.dst < b.dst),
pairs AS (SELECT year, u, v, count(*) AS common FROM hops GROUP BY year, u, v),
candidates AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM adj WHERE adj.year = p.year AND adj.src = p.u AND adj.dst = p.v)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY common DESC, u, v) AS rn FROM candidates),
top AS (SELECT year, u, v FROM ranked WHERE rn <= 100),
win AS (
  SELECT DISTINCT y.year, least(d.src, d.dst) AS u, greatest(d.src, d.dst) AS v FROM years y
  JOIN dated d ON d.linked_at >= make_timestamp(y.year, 1, 1, 0, 0, 0)
              AND d.linked_at < make_timestamp(y.year + 1, 1, 1, 0, 0, 0)
  WHERE d.src <> d.dst),
firsts AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(linked_at) AS first_at
  FROM dated WHERE src <> dst GROUP BY 1, 2),
fresh AS (
  SELECT y.year, count(f.u) AS new_pairs FROM years y
  LEFT JOIN firsts f ON f.first_at >= make_timestamp(y.year, 1, 1, 0, 0, 0)
                    AND f.first_at < make_timestamp(y.year + 1, 1, 1, 0, 0, 0)
  GROUP BY y.year),
stats AS (
  SELECT y.year, count(t.u) AS returned, count(w.u) AS hits FROM years y
  LEFT JOIN top t ON t.year = y.year
  LEFT JOIN win w ON w.year = t.year AND w.u = t.u AND w.v = t.v
  GROUP BY y.year)
SELECT CAST(s.year AS INTEGER) AS year, s.returned, s.hits,
       CASE WHEN s.returned > 0 THEN CAST(s.hits AS DOUBLE) / s.returned END AS precision,
       f.new_pairs
FROM stats s JOIN fresh f ON f.year = s.year
