WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT
        row_id,
        doc_id,
        CASE WHEN len(words) < 2 THEN words
            ELSE list_distinct([p[1] || ' ' || p[2] FOR p IN list_zip(words, words[2:], true)])
        END AS shingles
    FROM texts
), postings AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings AS a
    JOIN postings AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_id, b.row_id, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    least(doc_id, smallest) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets
LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
