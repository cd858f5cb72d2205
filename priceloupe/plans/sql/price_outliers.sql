WITH brands AS (
    SELECT brand, avg(price_double) AS brand_mean, stddev_samp(price_double) AS brand_stddev
    FROM priced
    GROUP BY brand
    HAVING count(DISTINCT price_double) > 1
)
SELECT
    id, brand, price_double, brand_mean, brand_stddev,
    (price_double - brand_mean) / brand_stddev AS z_score
FROM priced JOIN brands USING (brand)
WHERE abs(z_score) > 3
