-- prefix: upload_classify_prefix
SELECT file, line_no, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(f1 AS BIGINT) END AS src,
       CASE WHEN reason IS NULL THEN CAST(f2 AS BIGINT) END AS dst,
       reason
FROM classified
