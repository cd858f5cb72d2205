WITH kinds AS (
    SELECT coalesce(nullif(brand, ''), 'N/A') AS brand, CASE
        WHEN coalesce(price, '') = '' THEN 'missing'
        WHEN price = 'Price on request' THEN 'on_request'
        WHEN price_double IS NULL THEN 'unreadable'
        WHEN price_double = 0 THEN 'zero'
        WHEN price_double < 0 THEN 'negative'
        ELSE 'positive'
    END AS kind
    FROM listings LEFT JOIN prices USING (price)
)
SELECT
    brand, kind, count(*) AS listing_count,
    count(*) / sum(count(*)) OVER (PARTITION BY brand) AS brand_share
FROM kinds
GROUP BY brand, kind
