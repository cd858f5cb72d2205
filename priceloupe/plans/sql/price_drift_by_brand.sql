WITH offers AS (
    SELECT brand, price_double, false AS is_feed FROM clean_catalog
    UNION ALL SELECT brand, price_double, true FROM clean_feed
),
bands AS (
    SELECT brand, count(*) FILTER (NOT is_feed) AS listed, count(*) FILTER (is_feed) AS arrived
    FROM offers WHERE price_double > 0 GROUP BY brand, greatest(floor(log2(price_double)), -1)
),
shares AS (
    SELECT *,
        (listed + 0.5e0) / sum(listed + 0.5e0) OVER (PARTITION BY brand) AS p,
        (arrived + 0.5e0) / sum(arrived + 0.5e0) OVER (PARTITION BY brand) AS q
    FROM bands
)
SELECT brand, sum(listed)::BIGINT AS catalog_count, sum(arrived)::BIGINT AS feed_count,
    if(catalog_count > 0 AND feed_count > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index
FROM shares GROUP BY brand
