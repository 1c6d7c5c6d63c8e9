-- The words of each document that lie in a run of 13 words of a benchmark item, or in the whole of a shorter item.
WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, place, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    JOIN widths ON NOT is_item OR width = least(n_words, 13)
    WINDOW ahead AS (PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY place + width <= n_words
), hits AS (
    -- Windows that follow each other in both texts make up one match.
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, doc.place, doc.width, doc.place - item.place AS shift,
        doc.place - dense_rank() OVER (PARTITION BY doc.id, item.id, shift ORDER BY doc.place) AS streak
    FROM windows AS doc JOIN windows AS item USING (run)
    WHERE item.is_item AND NOT doc.is_item
), covered AS (
    SELECT *, count(DISTINCT word) OVER (PARTITION BY doc_id, item_id, shift, streak) AS match_words
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM hits)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(max(match_words), 0) AS longest_match
FROM split LEFT JOIN covered ON covered.doc_id = split.id
WHERE NOT is_item
GROUP BY id, n_words
