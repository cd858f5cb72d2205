SELECT
    id,
    brand,
    price_double,
    cume_dist() OVER (PARTITION BY brand ORDER BY price_double) AS brand_percentile,
    cume_dist() OVER (ORDER BY price_double) AS market_percentile
FROM priced
