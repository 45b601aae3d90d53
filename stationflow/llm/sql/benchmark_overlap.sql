WITH split AS (
    SELECT kind, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
windows AS (
    SELECT id::VARCHAR AS item_id, unnest([
        words[start:start + 9] FOR start IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS passage
    FROM split
    WHERE kind = 'item' AND len(words) > 0
),
passages AS (
    SELECT id, unnest(generate_series(1, len(words))) AS start, unnest([
        words[start:start + width - 1] FOR start IN generate_series(1, len(words))
    ]) AS passage
    FROM split, (SELECT DISTINCT len(passage) AS width FROM windows)
    WHERE kind = 'document'
),
hits AS (SELECT id, item_id, unnest(range(start, start + len(passage))) AS word FROM passages JOIN windows USING (passage))
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (FROM split WHERE kind = 'document')
LEFT JOIN hits USING (id)
GROUP BY id
