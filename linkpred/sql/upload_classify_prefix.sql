-- Every upload line with the first reject reason that applies (null = good).
WITH split AS (
  SELECT file, line_no, value,
         trim(value, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS body,
         string_split(value, chr(9)) AS parts
  FROM upload_lines),
fields AS (
  SELECT *,
         trim(parts[1], ' ' || chr(13) || chr(10) || chr(12) || chr(11)) AS f1,
         CASE WHEN len(parts) >= 2
              THEN trim(parts[2], ' ' || chr(13) || chr(10) || chr(12) || chr(11)) END AS f2
  FROM split),
classified AS (
  SELECT file, line_no, value, f1, f2,
         CASE
           WHEN body = '' THEN 'blank'
           WHEN starts_with(body, '#') THEN 'comment'
           WHEN f2 IS NULL OR f1 = '' OR f2 = '' THEN 'missing_field'
           WHEN NOT regexp_full_match(f1, '[+-]?[0-9]+') OR NOT regexp_full_match(f2, '[+-]?[0-9]+')
             THEN 'not_integer'
           WHEN TRY_CAST(f1 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'out_of_range'
         END AS reason
  FROM fields)
