WITH RECURSIVE linkable AS (
    SELECT
        id, nullif(name, '') AS name, nullif(price, '') AS price,
        dense_rank() OVER (
            ORDER BY brand, model, ref, mvmt, casem, bracem, yop, cond, sex, size, condition
        ) AS watch
    FROM listings
    WHERE brand <> '' AND ref <> ''
),
links AS (
    SELECT id, min(id) OVER (PARTITION BY watch, name) AS hub FROM linkable WHERE name IS NOT NULL
    UNION
    SELECT id, min(id) OVER (PARTITION BY watch, price) FROM linkable WHERE price IS NOT NULL
),
neighbours AS (
    SELECT id, hub AS other FROM links UNION SELECT hub, id FROM links
),
reached (id, origin) AS (
    SELECT id, id FROM listings WHERE id NOT IN (SELECT id FROM links WHERE hub < id)
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE origin < other
),
clusters AS (
    SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id
)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
