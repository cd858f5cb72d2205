SELECT brand, avg(price_double) AS mean_price, format('{:,.2f}', mean_price) AS mean_text
FROM priced
GROUP BY brand
