WITH firsts AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(linked_at) AS first_at
  FROM coauthor_links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND linked_at IS NOT NULL AND src <> dst
  GROUP BY 1, 2),
per_month AS (
  SELECT CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS new_pairs
  FROM firsts GROUP BY 1)
SELECT month, new_pairs, CAST(sum(new_pairs) OVER (ORDER BY month) AS BIGINT) AS total_pairs
FROM per_month
