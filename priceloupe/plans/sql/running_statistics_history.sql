WITH days AS (
    SELECT DISTINCT brand, arrived_at::DATE AS arrival_day FROM clean_feed
)
SELECT
    brand,
    arrival_day,
    count(*) AS row_count,
    avg(price_double) AS mean_price,
    stddev_samp(price_double) AS stddev_price,
    max(price_double) AS max_price,
    min(nullif(price_double, 0)) AS min_price
FROM days JOIN clean_feed USING (brand)
WHERE arrived_at::DATE <= arrival_day
GROUP BY brand, arrival_day
