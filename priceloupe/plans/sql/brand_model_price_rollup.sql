SELECT
    CASE WHEN brand IS NULL THEN 'all' WHEN model IS NULL THEN 'brand' ELSE 'model' END AS level,
    brand,
    model,
    count(*) AS listing_count,
    count(stated) AS priced_count,
    avg(stated) AS mean_price,
    stddev_samp(stated) AS stddev_price,
    max(stated) AS max_price,
    min(stated) AS min_price
FROM (SELECT brand, model, nullif(price_double, 0) AS stated FROM clean_catalog)
GROUP BY ROLLUP (brand, model)
HAVING count(*) > 0
