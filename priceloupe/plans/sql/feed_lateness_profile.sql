WITH bands AS (
    SELECT 0::DOUBLE AS hours_from UNION ALL SELECT pow(2, range) FROM range(64)
),
delays AS (
    SELECT greatest(epoch(arrived_at - seen_at) / 3600, 0) AS hours
    FROM listing_feed
    WHERE seen_at IS NOT NULL
)
SELECT
    hours_from,
    count(*) AS row_count,
    (SELECT avg((hours >= hours_from)::INTEGER) FROM delays) AS share_this_late
FROM delays ASOF JOIN bands ON hours >= hours_from
GROUP BY hours_from
