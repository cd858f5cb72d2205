WITH newest AS (
    SELECT brand, nullif(price_double, 0) AS stated
    FROM clean_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY seen_at DESC NULLS LAST, chunk_id DESC, line_no DESC
    ) = 1
)
SELECT
    brand,
    count(*) AS listing_count,
    count(stated) AS priced_count,
    avg(stated) AS mean_price,
    max(stated) AS max_price,
    min(stated) AS min_price
FROM newest
GROUP BY brand
