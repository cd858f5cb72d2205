WITH brands AS (
    SELECT brand, quantile_disc(price_double, 0.5) AS brand_median FROM priced GROUP BY brand
),
per_attribute AS (
    SELECT * FROM priced
    UNPIVOT (attribute_value FOR attribute IN (mvmt, casem, bracem, cond, sex, condition))
)
SELECT
    brand,
    attribute,
    attribute_value,
    count(*) AS priced_count,
    avg(price_double) AS mean_price,
    quantile_disc(price_double, 0.5) AS median_price,
    median_price / brand_median AS brand_ratio
FROM per_attribute JOIN brands USING (brand)
GROUP BY brand, attribute, attribute_value, brand_median
