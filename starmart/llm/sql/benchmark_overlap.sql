WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, row_no, unnest(words) AS word, unnest(range(len(words))) AS start
          FROM texts)
), item_windows AS (
    SELECT DISTINCT coalesce(id::VARCHAR, '') AS item, len(ahead) AS size, ahead AS phrase
    FROM starts
    WHERE is_item AND (len(ahead) = 10 OR start = 0)
), document_windows AS (
    SELECT row_no, start, ahead[1:size] AS phrase
    FROM starts, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT row_no, item, unnest(range(start, start + size)) AS word_no
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
