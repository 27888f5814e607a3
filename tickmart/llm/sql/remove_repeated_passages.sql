WITH worded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, md5(coalesce(text, ''))) AS row, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, start, word, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT row, unnest(range(len(words))) AS start, unnest(words) AS word FROM worded)
    WINDOW ahead AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT row, start, word,
        width = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY row, start) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT row, start, word, bool_or(repeats) OVER (
        PARTITION BY row ORDER BY start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY start) AS text
    FROM covered
    WHERE NOT is_removed
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row)
