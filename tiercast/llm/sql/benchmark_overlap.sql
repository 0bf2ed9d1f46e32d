WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id, width, place, words[place:place + width - 1] AS run
    FROM (SELECT *, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts(place)
), document_windows AS (
    SELECT id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (
        SELECT id, list_transform(range(1, len(words) - width + 2), lambda place: words[place:place + width - 1]) AS runs
        FROM split, (SELECT DISTINCT width FROM item_windows)
        WHERE NOT is_item)
), hits AS (
    SELECT DISTINCT d.id, i.id AS item_id, d.place, d.place - i.place AS alignment, i.width
    FROM document_windows AS d JOIN item_windows AS i USING (run)
), covered AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits, unnest(range(place, place + width)) AS inside(word)
    GROUP BY id
), matches AS (
    SELECT id, count(*) + max(width) - 1 AS words
    FROM (SELECT *, place - row_number() OVER (PARTITION BY id, item_id, alignment ORDER BY place) AS streak FROM hits)
    GROUP BY id, item_id, alignment, streak
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated,
    coalesce((SELECT max(words) FROM matches WHERE matches.id = split.id), 0) AS longest_match
FROM split LEFT JOIN covered USING (id)
WHERE NOT is_item
