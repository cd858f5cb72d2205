WITH sightings AS (
    SELECT coalesce(nullif(brand, ''), 'N/A') AS brand, price_double
    FROM (SELECT DISTINCT * EXCLUDE (chunk_id, line_no, arrived_at) FROM listing_feed)
    LEFT JOIN prices USING (price)
)
SELECT
    brand,
    count(*) AS sighting_count,
    avg(price_double) AS mean_price,
    stddev_samp(price_double) AS stddev_price,
    max(price_double) AS max_price,
    min(nullif(price_double, 0)) AS min_price
FROM sightings
GROUP BY brand
