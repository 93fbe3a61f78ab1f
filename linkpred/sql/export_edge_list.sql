SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b,
       concat(least(src, dst), chr(9), greatest(src, dst)) AS value
FROM coauthor_links WHERE src IS NOT NULL AND dst IS NOT NULL
