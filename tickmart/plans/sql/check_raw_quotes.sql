-- uses: broker_fields
WITH found AS (
    SELECT *, if(doc IS NULL, NULL, nullif(concat_ws(', ',
        if(own_id <> '', NULL, 'collection_id'),
        if((doc ->> '$.collected_at') <> '', NULL, 'collected_at'),
        if(has_stock, NULL, 'stock'),
        if(json_type(output) = 'OBJECT',
            nullif(array_to_string(['response.body.output.' || f
                FOR f IN ['stck_prpr', 'stck_oprc', 'stck_hgpr', 'stck_lwpr']
                IF coalesce(json_extract_string(output, f), '') = ''], ', '), ''),
            'response.body.output')), '')) AS missing_fields
    FROM broker_fields
    WHERE tr_id IS DISTINCT FROM 'FHKST03010100'
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN rt_cd IS DISTINCT FROM '0' THEN 'bad_status'
        WHEN missing_fields IS NOT NULL THEN 'missing_fields' END AS reason
    FROM found
)
SELECT collection_id, if(reason IS NULL, 'pass', 'fail') AS status, reason, missing_fields, rt_cd,
    (doc ->> '$.response.body.msg_cd') AS msg_cd
FROM judged
