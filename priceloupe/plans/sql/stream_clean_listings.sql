SELECT * EXCLUDE (chunk_id, line_no, arrived_at, seen_at)
FROM clean_feed
