SELECT
    brand,
    coalesce(stddev_samp(price_double), 0) AS stddev_price,
    format('{:,.2f}', stddev_price) AS stddev_text
FROM clean_catalog
GROUP BY brand
