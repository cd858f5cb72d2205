WITH pieces AS (
    SELECT
        id,
        [run FOR run IN regexp_extract_all(yop, '\d+')
            IF length(run) = 4 AND run BETWEEN '1800' AND '2099'] AS years,
        regexp_extract(size, '(\d+(?:[.,]\d+)?) *([cC][mM]|")?', ['number', 'unit']) AS measure
    FROM listings
)
SELECT
    id,
    years[1]::INTEGER AS production_year,
    try_cast(replace(measure.number, ',', '.') AS DOUBLE)
        * CASE lower(measure.unit) WHEN 'cm' THEN 10 WHEN '"' THEN 25.4 ELSE 1 END AS size_mm
FROM pieces
