SELECT
    chunk_id, line_no, id,
    coalesce(COLUMNS(* EXCLUDE (chunk_id, line_no, arrived_at, seen_at, id)), 'N/A') AS "\0"
FROM listing_feed
