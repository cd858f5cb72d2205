WITH ranges AS (
    SELECT brand, ref, min(price_double) AS catalog_min, max(price_double) AS catalog_max
    FROM priced
    WHERE brand <> 'N/A' AND ref <> 'N/A'
    GROUP BY brand, ref
)
SELECT
    chunk_id, line_no, id, brand, ref, price_double, catalog_min, catalog_max,
    CASE WHEN price_double < catalog_min THEN 'below' ELSE 'above' END AS alert
FROM clean_feed JOIN ranges USING (brand, ref)
WHERE price_double <> 0 AND price_double NOT BETWEEN catalog_min AND catalog_max
