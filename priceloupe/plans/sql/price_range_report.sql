SELECT brand, max_price, min_price
FROM (SELECT brand, max(price_double) AS max_price FROM clean_catalog GROUP BY brand)
JOIN (SELECT brand, min(price_double) AS min_price FROM priced GROUP BY brand) USING (brand)
