WITH spellings AS (
    SELECT
        brand, count(*) AS listing_count,
        lower(regexp_replace(trim(nfc_normalize(brand), ' '), ' +', ' ', 'g')) AS name_key
    FROM clean_catalog
    GROUP BY brand
)
SELECT
    brand,
    first(brand) OVER (PARTITION BY name_key ORDER BY listing_count DESC, brand) AS canonical_brand,
    listing_count,
    (sum(listing_count) OVER (PARTITION BY name_key))::BIGINT AS merged_count
FROM spellings
