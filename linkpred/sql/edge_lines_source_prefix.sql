-- Exported lines parsed as edges: first two tab-separated fields, trimmed.
WITH valid AS (
  SELECT CAST(trim(split_part(value, chr(9), 1), ' ' || chr(13)) AS BIGINT) AS src,
         CAST(trim(split_part(value, chr(9), 2), ' ' || chr(13)) AS BIGINT) AS dst
  FROM edge_lines),
