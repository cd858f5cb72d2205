WITH entries AS (
    SELECT
        id,
        CASE WHEN name NOT IN ('', 'N/A', '-') THEN name END AS name,
        CASE WHEN brand NOT IN ('', 'N/A', '-') THEN brand END AS brand,
        field,
        CASE WHEN value NOT IN ('', 'N/A', '-') THEN value END AS value
    FROM listings, LATERAL (VALUES ('model', model), ('ref', ref)) AS fields(field, value)
),
spellings AS (SELECT brand, field, value, count(*) AS uses FROM entries GROUP BY ALL),
found AS (
    SELECT id, field, first(s.value ORDER BY length(s.value) DESC, uses DESC, s.value) AS found
    FROM entries e JOIN spellings s USING (brand, field)
    WHERE e.value IS NULL AND contains(
        translate(' ' || name || ' ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(' ' || s.value || ' ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
    GROUP BY id, field
),
filled AS (
    SELECT id, field, coalesce(value, found) AS result,
        CASE WHEN value IS NOT NULL THEN 'stated' WHEN found IS NOT NULL THEN 'title' ELSE 'none'
        END AS source
    FROM entries LEFT JOIN found USING (id, field)
)
SELECT id, m.result AS model, m.source AS model_source, r.result AS ref, r.source AS ref_source
FROM filled m JOIN filled r USING (id)
WHERE m.field = 'model' AND r.field = 'ref'
