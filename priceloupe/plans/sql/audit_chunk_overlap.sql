WITH traced AS (
    SELECT chunk_id, row_number() OVER sighting AS delivery, first(chunk_id) OVER sighting AS origin
    FROM listing_feed
    WINDOW sighting AS (
        PARTITION BY
            seen_at, id, name, price, brand, model, ref, mvmt, casem, bracem, yop, cond, sex, size,
            condition
        ORDER BY arrived_at, chunk_id, line_no
    )
)
SELECT
    chunk_id,
    count(*) AS row_count,
    count(*) FILTER (delivery = 1) AS new_count,
    count(*) FILTER (delivery > 1 AND origin = chunk_id) AS inner_repeat_count,
    count(*) FILTER (origin <> chunk_id) AS overlap_count,
    count(DISTINCT origin) FILTER (origin <> chunk_id) AS source_chunk_count
FROM traced
GROUP BY chunk_id
