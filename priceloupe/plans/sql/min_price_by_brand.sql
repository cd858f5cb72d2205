SELECT brand, min(price_double) AS min_price
FROM priced
GROUP BY brand
