WITH memberships AS (
    SELECT id, price_double, 1 AS distance, 'ref' AS basis, [brand, ref] AS shared
    FROM clean_catalog
    UNION ALL SELECT id, price_double, 2, 'model', [brand, model] FROM clean_catalog
    UNION ALL SELECT id, price_double, 3, 'brand', [brand] FROM clean_catalog
    UNION ALL SELECT id, price_double, 4, 'all', [] FROM clean_catalog
),
medians AS (
    SELECT
        basis, shared,
        count(nullif(price_double, 0)) AS comparable_count,
        quantile_disc(nullif(price_double, 0), 0.5) AS estimated_price
    FROM memberships
    WHERE NOT list_contains(shared, 'N/A')
    GROUP BY basis, shared
    HAVING comparable_count > 0 OR basis = 'all'
)
SELECT id, basis, comparable_count, estimated_price
FROM memberships JOIN medians USING (basis, shared)
WHERE coalesce(price_double, 0) = 0
QUALIFY distance = min(distance) OVER (PARTITION BY id)
