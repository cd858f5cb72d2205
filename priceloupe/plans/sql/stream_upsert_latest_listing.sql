SELECT * EXCLUDE (chunk_id, line_no, arrived_at, seen_at), seen_at
FROM clean_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY seen_at DESC NULLS LAST, chunk_id DESC, line_no DESC
) = 1
