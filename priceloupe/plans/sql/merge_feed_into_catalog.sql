WITH newest AS (
    SELECT * EXCLUDE (chunk_id, line_no, arrived_at, seen_at)
    FROM listing_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY seen_at DESC NULLS LAST, chunk_id DESC, line_no DESC
    ) = 1
),
same AS (
    SELECT * FROM newest INTERSECT SELECT * FROM listings
)
SELECT *, 'kept' AS outcome FROM listings ANTI JOIN newest USING (id)
UNION ALL
SELECT *, CASE
    WHEN id IN (SELECT id FROM same) THEN 'unchanged'
    WHEN id IN (SELECT id FROM listings) THEN 'updated'
    ELSE 'inserted'
END
FROM newest
