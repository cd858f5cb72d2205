SELECT
    brand,
    ref,
    count(*) AS row_count,
    avg(price_double) AS mean_price,
    stddev_samp(price_double) AS stddev_price,
    max(price_double) AS max_price,
    min(nullif(price_double, 0)) AS min_price
FROM clean_feed
GROUP BY brand, ref
