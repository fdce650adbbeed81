WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, len(ahead) AS width, ahead AS wording
    FROM stretches WHERE is_item AND len(ahead) = least(n_words, 10)
), occurrences AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
    FROM (SELECT *, ahead[:width] AS wording FROM stretches, (SELECT DISTINCT width FROM windows) WHERE NOT is_item)
    JOIN windows USING (width, wording)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
