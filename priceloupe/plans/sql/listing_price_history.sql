WITH sightings AS (
    SELECT id, seen_at, price_double
    FROM clean_feed
    WHERE id IS NOT NULL AND seen_at IS NOT NULL AND price_double IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY chunk_id DESC, line_no DESC) = 1
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY seen_at)
            - row_number() OVER (PARTITION BY id, price_double ORDER BY seen_at) AS island
    FROM sightings
),
periods AS (
    SELECT id, price_double, min(seen_at) AS valid_from, count(*) AS sighting_count
    FROM islands
    GROUP BY id, price_double, island
)
SELECT
    id,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    price_double,
    lag(price_double) OVER in_order AS previous_price,
    sighting_count
FROM periods
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
