, valid AS (
  SELECT CAST(f1 AS BIGINT) AS src, CAST(f2 AS BIGINT) AS dst FROM classified WHERE reason IS NULL),
