SELECT source,
       count(*) AS rows,
       count(*) - count(DISTINCT link_id) AS copies,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_endpoint,
       count(*) FILTER (WHERE src = dst) AS self_links,
       count(*) FILTER (WHERE linked_at IS NOT NULL
                          AND epoch_us(loaded_at) - epoch_us(linked_at) > 2592000000000) AS late,
       count(*) FILTER (WHERE linked_at IS NULL) AS no_event_time
FROM coauthor_links GROUP BY source
