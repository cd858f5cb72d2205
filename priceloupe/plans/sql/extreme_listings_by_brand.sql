WITH ranked AS (
    SELECT
        brand, 'highest' AS side, id, price_double,
        row_number() OVER (PARTITION BY brand ORDER BY price_double DESC, id) AS place
    FROM priced
    UNION ALL
    SELECT
        brand, 'lowest', id, price_double,
        row_number() OVER (PARTITION BY brand ORDER BY price_double, id)
    FROM priced
)
SELECT ranked.brand, side, place::INTEGER AS place, id, name, price_double
FROM ranked JOIN listings USING (id)
WHERE place <= 10
