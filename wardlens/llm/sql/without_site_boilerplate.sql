-- DuckDB: each document without the lines on over 2%, and at least three, of its source's documents.
WITH lines AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS pages,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS on_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
), judged AS (
    SELECT doc_id, place, line, content != '' AND on_pages >= 3 AND on_pages / pages > 0.02 AS goes
    FROM counted
)
SELECT doc_id, source,
       if(count(line) = 0, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT goes), '')) AS text,
       count(line) AS n_lines, count(line) FILTER (WHERE goes) AS n_lines_dropped
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
