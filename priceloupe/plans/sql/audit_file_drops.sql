WITH drops AS (
    SELECT file_id, path, row_number() OVER (PARTITION BY path ORDER BY dropped_at, file_id) AS turn
    FROM file_drops
),
files AS (
    SELECT file_id, len([r FOR r IN regexp_split_to_array(unquoted, '\r?\n') IF r <> '']) AS records
    FROM (SELECT file_id, regexp_replace(content, '"[^"]*"', 'x', 'g') unquoted FROM listing_files)
)
SELECT
    file_id,
    greatest(records - 1, 0) AS record_count,
    count(DISTINCT path) AS path_count,
    count(*) FILTER (turn = 1) AS times_read,
    CASE
        WHEN path_count = 0 THEN 'never_dropped'
        WHEN times_read = 0 THEN 'lost'
        WHEN times_read = 1 THEN 'read_once'
        ELSE 'read_repeatedly'
    END AS outcome
FROM files LEFT JOIN drops USING (file_id)
GROUP BY file_id, records
