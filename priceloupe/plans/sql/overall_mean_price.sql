SELECT count(*) AS priced_count, avg(price_double) AS mean_price
FROM priced
