SELECT
    id,
    row_number() OVER (ORDER BY md5('42:' || id), id) AS shuffle_rank,
    (shuffle_rank - 1) // 5000 AS chunk_no
FROM listings
