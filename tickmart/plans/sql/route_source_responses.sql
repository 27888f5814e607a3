-- uses: broker_fields
SELECT CASE tr_id WHEN 'FHKST01010100' THEN 'quote' WHEN 'FHKST03010100' THEN 'daily'
    ELSE 'unknown' END AS kind,
    collection_id, 1 AS page_no, kind <> 'unknown' AND rt_cd IS NOT DISTINCT FROM '0' AS accepted,
    rt_cd AS status, (doc ->> '$.response.body.msg1') AS message
FROM broker_fields
UNION
SELECT 'feed', collection_id, 1,
    coalesce(regexp_matches(response.body, '^[\s\p{Z}]*(<\?xml|<rss)')
        AND contains(response.body, '<rss'), false), NULL, NULL
FROM feed_payloads
UNION
SELECT 'disclosure', collection_id, page_no,
    coalesce(response.body.status IN ('000', '013'), false),
    response.body.status, response.body.message
FROM disclosure_pages
