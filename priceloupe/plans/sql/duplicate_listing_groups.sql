SELECT id, min(id) OVER offer AS kept_id, count(*) OVER offer AS group_size, brand, price
FROM listings
WINDOW offer AS (
    PARTITION BY
        name, price, brand, model, ref, mvmt, casem, bracem, yop, cond, sex, size, condition
)
QUALIFY group_size > 1
