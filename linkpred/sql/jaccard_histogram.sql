-- prefix: coauthor_source_prefix graph_prefix
SELECT CAST((common * 10 + union_size - 1) // union_size AS INTEGER) AS band,
       count(*) AS candidates, count(*) FILTER (WHERE common = union_size) AS perfect
FROM sized GROUP BY band
