SELECT
    brand,
    ref,
    count(*) AS priced_count,
    quantile_disc(price_double, 0.5) AS median_price,
    avg(price_double) AS mean_price,
    coalesce(stddev_samp(price_double), 0) AS stddev_price,
    max(price_double) AS max_price,
    min(price_double) AS min_price
FROM priced
GROUP BY brand, ref
