SELECT
    brand,
    count(nullif(price_double, 0)) AS priced_count,
    count(*) FILTER (price_double = 0) AS zero_count,
    avg(nullif(price_double, 0)) AS batch_mean,
    avg(price_double) AS stream_mean,
    quantile_disc(nullif(price_double, 0), 0.5) AS batch_median,
    quantile_disc(price_double, 0.5) AS stream_median
FROM clean_catalog
GROUP BY brand
