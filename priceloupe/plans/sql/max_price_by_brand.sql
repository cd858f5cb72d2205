SELECT brand, max(price_double) AS max_price
FROM clean_catalog
GROUP BY brand
