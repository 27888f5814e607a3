-- Each distinct broker payload with the fields that decide what becomes of it.
WITH objects AS (
    SELECT DISTINCT collection_id, payload,
        CASE WHEN json_valid(payload)
            THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
    FROM broker_payloads
)
SELECT *,
    (doc ->> '$.request.headers.tr_id') AS tr_id,
    (doc ->> '$.response.body.rt_cd') AS rt_cd,
    (doc ->> '$.collection_id') AS own_id,
    (doc -> '$.response.body.output') AS output,
    coalesce(json_type(doc, '$.stock') = 'OBJECT' AND len(json_keys(doc, '$.stock')) > 0,
        false) AS has_stock,
    try_cast(regexp_extract(doc ->> '$.collected_at', '^([\d-]{10}T[\d:]{8}(\.\d+)?)\+09:00$',
        1) AS TIMESTAMP) AS collected_at
FROM objects
