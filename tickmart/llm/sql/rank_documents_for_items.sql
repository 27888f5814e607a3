WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT row_number() OVER (), *, true FROM (SELECT DISTINCT item_id, text FROM benchmark)
), counted AS MATERIALIZED (
    SELECT row, id, is_item, term, count(*) AS tf
    FROM (
        SELECT row, id, is_item, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT row, id AS doc_id, term, tf,
        sum(tf) OVER (PARTITION BY row) AS length, count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(DISTINCT row) FROM counted WHERE NOT is_item) AS all_docs,
        (SELECT sum(tf) FROM counted WHERE NOT is_item) AS all_terms
    FROM counted
    WHERE NOT is_item
), scored AS (
    SELECT asked.row AS item, asked.id AS item_id, doc_id,
        sum(asked.tf
            * floor(1000 * ln((2 * all_docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT
            * (1000000000 * postings.tf
                // (1000 * postings.tf + 12 * (75 + 25 * length * all_docs // all_terms)))
        )::BIGINT AS score
    FROM counted AS asked JOIN postings USING (term)
    WHERE is_item
    GROUP BY asked.row, asked.id, postings.row, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
