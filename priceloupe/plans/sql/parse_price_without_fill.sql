SELECT id, price, CASE WHEN price IS NULL THEN 0 ELSE price_double END AS price_double
FROM listings LEFT JOIN prices USING (price)
