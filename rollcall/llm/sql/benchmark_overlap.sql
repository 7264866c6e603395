WITH spelt AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)),
placed AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT line, doc_id, item_id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM spelt)),
item_windows AS (
    SELECT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS phrase
    FROM placed WHERE doc_id IS NULL AND place <= greatest(n_words - 9, 1)),
document_windows AS (
    SELECT doc_id, place, array_to_string(ahead[1:width], ' ') AS phrase
    FROM placed JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM spelt LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
