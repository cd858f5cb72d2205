WITH comparable AS (
    SELECT id, brand, model, price, price_double
    FROM priced
    WHERE price_double > 0 AND brand <> 'N/A' AND model <> 'N/A'
),
models AS (
    SELECT
        brand, model, count(*) AS comparable_count, quantile_disc(price_double, 0.5) AS model_median
    FROM comparable
    GROUP BY brand, model
    HAVING comparable_count >= 5
)
SELECT *, price_double / pow(10, round(log10(price_double / model_median))) AS suggested_price
FROM comparable JOIN models USING (brand, model)
WHERE price_double >= 30 * model_median OR 30 * price_double <= model_median
