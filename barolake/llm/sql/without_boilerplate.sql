WITH pages AS MATERIALIZED (
    SELECT
        row_number() OVER () AS page,
        doc_id,
        source,
        string_split(text, chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), numbered AS (
    SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS line_pages
    FROM (SELECT *, trim(line, E' \t\n\r\f' || chr(11)) AS bare FROM numbered)
), kept AS (
    SELECT page, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS text
    FROM counted
    WHERE bare = '' OR line_pages < 5 OR line_pages / site_pages <= 0.02
    GROUP BY page
)
SELECT
    doc_id,
    source,
    coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n_kept, 0) AS n_lines_removed,
    CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text
FROM pages
LEFT JOIN kept USING (page)
