WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        is_item,
        id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^[:space:][:punct:]]+'
        ) AS w
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT DISTINCT true, item_id, text FROM benchmark
    )
), shingles AS MATERIALIZED (
    SELECT DISTINCT
        row_id, is_item, id, unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:], true)) AS shingle
    FROM texts
), leaks AS (
    SELECT doc.row_id, item.id AS item_id, count(*) / item.size AS containment
    FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles WHERE is_item) AS item
    JOIN shingles AS doc ON doc.shingle = item.shingle AND NOT doc.is_item
    GROUP BY doc.row_id, item.row_id, item.id, item.size
    HAVING containment >= 0.8
)
SELECT
    id AS doc_id,
    count(containment) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id NULLS FIRST) FILTER (containment > 0), []) AS item_ids,
    coalesce(max(containment), 0) AS max_containment
FROM texts
LEFT JOIN leaks USING (row_id)
WHERE NOT is_item
GROUP BY row_id, id
