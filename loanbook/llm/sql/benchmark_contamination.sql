-- Per document, the words inside any occurrence of ten consecutive words of a benchmark item, or of all of a shorter one.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
passages AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width, array_to_string(words[first:first + 9], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first FROM split WHERE side = 'item')
    WHERE len(words) > 0
),
following_words AS (
    SELECT line, first, list(word) OVER (PARTITION BY line ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM split WHERE side = 'document')
),
stretches AS (
    SELECT line, first, array_to_string(ahead[1:width], ' ') AS passage
    FROM following_words JOIN (SELECT DISTINCT width FROM passages) ON width <= len(ahead)
),
hits AS (
    SELECT line, CAST(item_id AS VARCHAR) AS item, unnest(range(first, first + width)) AS word
    FROM stretches JOIN passages USING (passage)
),
totals AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.line IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (line)
WHERE side = 'document'
