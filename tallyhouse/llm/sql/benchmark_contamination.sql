WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL
          SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark)),
windows AS (
    SELECT item_id, width, array_to_string(words[place + 1:place + width], ' ') AS phrase
    FROM (SELECT item_id, words, least(len(words), 10) AS width,
                 unnest(range(greatest(len(words) - 9, 1))) AS place
          FROM worded WHERE doc_id IS NULL AND len(words) > 0)),
runs AS (
    SELECT doc_id, place, array_to_string(words[place + 1:place + width], ' ') AS phrase
    FROM (SELECT doc_id, words, width, unnest(range(len(words) - width + 1)) AS place
          FROM worded JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
          WHERE doc_id IS NOT NULL)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
