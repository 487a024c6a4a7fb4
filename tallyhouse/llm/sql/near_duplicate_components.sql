WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead
    ) AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n_words),
sized AS (SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(reached_id) AS component_id
FROM reached r
GROUP BY doc_id
