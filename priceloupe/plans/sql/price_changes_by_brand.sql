WITH sightings AS (
    SELECT id, seen_at, price_double
    FROM clean_feed
    WHERE id IS NOT NULL AND seen_at IS NOT NULL AND price_double > 0
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY chunk_id DESC, line_no DESC) = 1
),
steps AS (
    SELECT id, price_double / lag(price_double) OVER (PARTITION BY id ORDER BY seen_at) AS ratio
    FROM sightings
),
brands AS (
    SELECT id, brand
    FROM clean_feed
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY seen_at DESC NULLS LAST, chunk_id DESC, line_no DESC
    ) = 1
)
SELECT
    brand,
    count(DISTINCT id) AS listing_count,
    count(DISTINCT id) FILTER (ratio <> 1) AS repriced_count,
    count(*) FILTER (ratio < 1) AS cut_count,
    count(*) FILTER (ratio > 1) AS raise_count,
    1 - exp(avg(ln(ratio)) FILTER (ratio < 1)) AS mean_cut,
    exp(avg(ln(ratio)) FILTER (ratio > 1)) - 1 AS mean_raise
FROM steps JOIN brands USING (id)
GROUP BY brand
