WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[start], words[start + 1]) AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS start FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS near, b.doc_id AS far, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT near, far FROM shared JOIN sizes a ON a.doc_id = near JOIN sizes b ON b.doc_id = far
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, far FROM reach JOIN links ON near = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
