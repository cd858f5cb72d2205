SELECT
    brand,
    stddev_samp(price_double) AS stddev_price,
    format('{:,.2f}', stddev_price) AS stddev_text
FROM clean_feed
GROUP BY brand
