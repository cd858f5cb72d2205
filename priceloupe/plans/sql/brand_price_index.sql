WITH daily AS (
    SELECT id, coalesce(seen_at, arrived_at)::DATE AS seen_day, price_double AS asked
    FROM clean_feed WHERE price_double > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, seen_day ORDER BY seen_at DESC NULLS LAST, chunk_id DESC, line_no DESC
    ) = 1
),
matched AS (
    SELECT brand, seen_day, asked / price_double AS ratio,
        greatest(asked, price_double) <= 3 * least(asked, price_double) AS plausible
    FROM daily JOIN clean_catalog USING (id) WHERE price_double > 0
)
SELECT brand, seen_day,
    count(*) FILTER (plausible) AS matched_count,
    count(*) FILTER (NOT plausible) AS implausible_count,
    100 * exp(avg(ln(ratio)) FILTER (plausible)) AS price_index
FROM matched GROUP BY brand, seen_day
