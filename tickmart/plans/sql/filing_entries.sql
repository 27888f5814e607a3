-- The usable entries of the filings list, numbered in load order.
WITH entries AS (
    SELECT collection_id, page_no, collected_at, unnest(response.body.list) AS entry,
        generate_subscripts(response.body.list, 1) AS place
    FROM (SELECT DISTINCT * FROM disclosure_pages WHERE response.body.status IN ('000', '013'))
), trimmed AS (
    SELECT *, regexp_replace(entry.rcept_no, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS disclosure_id,
        regexp_extract(entry.rcept_dt, '^[\s\p{Z}]*(\d{8})[\s\p{Z}]*$', 1) AS day_text
    FROM entries
)
SELECT collection_id, page_no, disclosure_id, entry,
    try_strptime(day_text, '%Y%m%d')::DATE AS event_date,
    nullif(entry.stock_code, '') AS stock_code,
    row_number() OVER (ORDER BY collected_at, collection_id, page_no, place) AS load_no
FROM trimmed
WHERE disclosure_id <> '' AND event_date IS NOT NULL
