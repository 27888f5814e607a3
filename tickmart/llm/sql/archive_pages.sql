WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        row_number() OVER (PARTITION BY hex ORDER BY page_id DESC NULLS LAST) = 1 AS is_response,
        max(page_id) OVER (PARTITION BY hex) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four of Base32.
    array_to_string(list_transform(range(32), lambda place: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + (('0x' || substr(hex, 1 + place // 4 * 5, 5))::BIGINT >> 15 - place % 4 * 5) % 32,
        1)), '') AS payload_digest,
    if(is_response, 'response', 'revisit') AS record_type,
    if(is_response, NULL, response_id) AS refers_to
FROM payloads
