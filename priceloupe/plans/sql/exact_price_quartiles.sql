SELECT
    brand,
    n AS priced_count,
    sorted[(n + 3) // 4] AS q1_price,
    sorted[(n + 1) // 2] AS median_price,
    sorted[(3 * n + 3) // 4] AS q3_price
FROM (
    SELECT brand, count(*) AS n, list_sort(list(price_double)) AS sorted FROM priced GROUP BY brand
)
