WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY column_name, value
),
text_columns AS (
    SELECT unnest([
        'name', 'price', 'brand', 'model', 'ref', 'mvmt', 'casem', 'bracem', 'yop', 'cond', 'sex',
        'size', 'condition'
    ]) AS column_name
)
SELECT
    column_name,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_count,
    coalesce(max(n) FILTER (value = 'N/A'), 0) AS placeholder_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM text_columns LEFT JOIN counts USING (column_name)
GROUP BY column_name
