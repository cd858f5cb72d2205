WITH bands AS (
    SELECT 0::DOUBLE AS band_from UNION ALL SELECT pow(2, range) FROM range(1024)
)
SELECT
    brand, band_from, count(*) AS listing_count,
    count(*) / sum(count(*)) OVER (PARTITION BY brand) AS brand_share
FROM priced ASOF JOIN bands ON price_double >= band_from
GROUP BY brand, band_from
