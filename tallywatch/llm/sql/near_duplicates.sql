-- Every pair of documents that shares a shingle, compared on the shingles' own text.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)]) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlaps_of_pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
