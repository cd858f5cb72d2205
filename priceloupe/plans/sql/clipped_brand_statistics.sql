WITH RECURSIVE passes (brand, pass, total, kept) AS (
    SELECT brand, 0, count(*), list(price_double) FROM priced GROUP BY brand
    UNION ALL
    SELECT brand, pass + 1, total, survivors
    FROM (
        SELECT *, [p FOR p IN kept IF abs(p - mean) <= 3 * deviation] AS survivors
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
        WHERE pass < 10 AND list_min(kept) < list_max(kept)
    )
    WHERE len(survivors) < len(kept)
)
SELECT
    brand,
    pass AS rounds,
    len(kept) AS kept_count,
    total - len(kept) AS removed_count,
    list_avg(kept) AS mean_price,
    coalesce(list_stddev_samp(kept), 0) AS stddev_price
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY brand)
