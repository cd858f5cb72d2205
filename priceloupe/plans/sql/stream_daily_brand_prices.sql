SELECT
    brand,
    seen_day,
    count(*) AS row_count,
    count(*) FILTER (arrived_at::DATE > seen_day) AS late_count,
    avg(price_double) AS mean_price,
    stddev_samp(price_double) AS stddev_price,
    max(price_double) AS max_price,
    min(nullif(price_double, 0)) AS min_price
FROM (SELECT *, coalesce(seen_at, arrived_at)::DATE AS seen_day FROM clean_feed)
GROUP BY brand, seen_day
