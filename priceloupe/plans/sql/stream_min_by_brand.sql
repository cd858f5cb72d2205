SELECT brand, min(price_double) AS min_price, format('{:,.2f}', min_price) AS min_text
FROM clean_feed
WHERE price_double <> 0
GROUP BY brand
