WITH price_texts AS (
    SELECT price, regexp_replace(price, '[$,]', '', 'g') AS bare
    FROM (SELECT price FROM listings UNION SELECT price FROM listing_feed)
),
price_numbers AS (
    SELECT price, try_cast(regexp_extract(
        bare, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE) AS number
    FROM price_texts
),
prices AS (
    SELECT price, CASE
        WHEN price = 'Price on request' OR number = 0 THEN 0
        WHEN isfinite(number) THEN number
    END AS price_double
    FROM price_numbers
),
clean_catalog AS (
    SELECT
        id,
        coalesce(nullif(COLUMNS(* EXCLUDE (id, price_double)), ''), 'N/A') AS "\0",
        price_double
    FROM (SELECT * FROM listings LEFT JOIN prices USING (price))
),
priced AS (
    SELECT * FROM clean_catalog WHERE price_double <> 0
),
clean_feed AS (
    SELECT
        chunk_id, line_no, arrived_at, seen_at, id,
        coalesce(nullif(
            COLUMNS(* EXCLUDE (chunk_id, line_no, arrived_at, seen_at, id, price_double)), ''
        ), 'N/A') AS "\0",
        price_double
    FROM (SELECT * FROM listing_feed LEFT JOIN prices USING (price))
)
