WITH kept AS (
    SELECT id, seen_at, coalesce(nullif(brand, ''), 'N/A') AS brand
    FROM listing_feed
    WHERE id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY chunk_id DESC, line_no DESC) = 1
),
gaps AS (
    SELECT *, seen_at >= lag(seen_at) OVER (PARTITION BY id ORDER BY seen_at) + INTERVAL 168 HOUR
        AS after_gap
    FROM kept
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY seen_at) AS spell FROM gaps
)
SELECT
    id,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    count(*) AS sighting_count,
    arg_max(brand, seen_at) AS brand,
    CASE
        WHEN spell < max(spell) OVER (PARTITION BY id) THEN 'relisted'
        WHEN (SELECT max(arrived_at) FROM listing_feed) >= max(seen_at) + INTERVAL 168 HOUR
            THEN 'gone'
        ELSE 'active'
    END AS status
FROM numbered
GROUP BY id, spell
