"""Independent DuckDB reference implementations of some of the corpus queries."""

BOILERPLATE_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))
        AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
),
judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS goes
    FROM lines
)
SELECT
    doc_id,
    count(number)::INTEGER AS n_lines,
    (count(*) FILTER (goes))::INTEGER AS n_lines_removed,
    coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes),
        CASE WHEN count(number) > 0 THEN '' END
    ) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

JACCARD_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
    FROM split, generate_series(1, greatest(len(words) - 2, 1)) AS places(place)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

WARC_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referred AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to,
    NULL::VARCHAR AS error
FROM referred
"""
