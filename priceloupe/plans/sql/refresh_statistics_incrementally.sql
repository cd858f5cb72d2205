SELECT
    brand,
    count(*) AS row_count,
    avg(nullif(price_double, 0)) AS mean_price,
    coalesce(stddev_samp(price_double), 0) AS stddev_price,
    max(price_double) AS max_price,
    min(nullif(price_double, 0)) AS min_price
FROM (
    SELECT brand, price_double FROM clean_catalog
    UNION ALL
    SELECT brand, price_double FROM clean_feed
)
GROUP BY brand
