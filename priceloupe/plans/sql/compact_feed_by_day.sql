SELECT
    arrived_at::DATE AS arrival_day,
    count(DISTINCT chunk_id) AS chunk_count,
    count(*) AS row_count,
    count(DISTINCT id) AS listing_count,
    sum(price_double) AS price_sum
FROM clean_feed
GROUP BY arrival_day
