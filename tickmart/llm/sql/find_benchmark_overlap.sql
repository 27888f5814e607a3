WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, item_id, text, true FROM benchmark
), worded AS MATERIALIZED (
    SELECT row, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1),
        lambda place: array_to_string(words[place : place + 12], ' '))) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), following AS (
    SELECT row, start, list(word) OVER (
        PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT row, unnest(range(len(words))) AS start, unnest(words) AS word
        FROM worded
        WHERE NOT is_item)
), runs AS (
    SELECT row, start, array_to_string(run[1 : width], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run)
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT row, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (phrase))
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row)
WHERE NOT is_item
