-- Each document without the lines that are on over 1% of its source's pages, and on three at least.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS source_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row_no, source, source_pages, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS place
        FROM numbered
    )
), boilerplate AS (
    SELECT source, content
    FROM lines
    WHERE content != ''
    GROUP BY source, source_pages, content
    HAVING count(DISTINCT row_no) >= 3 AND count(DISTINCT row_no) / source_pages > 0.01
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN boilerplate USING (source, content)
    GROUP BY row_no
)
SELECT doc_id,
       coalesce(len(lines), 0) AS n_lines,
       n_lines - coalesce(n_kept, 0) AS n_lines_removed,
       CASE WHEN lines IS NOT NULL THEN coalesce(kept_text, '') END AS text
FROM numbered LEFT JOIN kept USING (row_no)
