SELECT DISTINCT link_id, src, dst, paper_id, linked_at, loaded_at, source FROM coauthor_links
