-- prefix: upload_classify_prefix
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'comment') AS comment,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE reason = 'not_integer') AS not_integer,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range
FROM classified GROUP BY file
