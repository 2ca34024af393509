-- Exact counts of sources for every line.
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS is_boilerplate
    FROM trimmed
    GROUP BY content
), cleaned AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), '') AS kept
    FROM trimmed JOIN spread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars,
       coalesce(removed, 0)::INT AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
