SELECT count(*) AS row_count, (count(*) + 4999) // 5000 AS chunk_count
FROM listings
