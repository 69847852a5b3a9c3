WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_places AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
    FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM item_places
),
passages AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE NOT is_item)
),
phrases AS (
    SELECT id, place, array_to_string(ahead[1:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM passages)
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
