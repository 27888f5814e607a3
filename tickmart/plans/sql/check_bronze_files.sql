-- uses: broker_fields
SELECT collection_id, if(own_id = collection_id, 'pass', 'fail') AS status,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'missing_or_empty'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN own_id IS DISTINCT FROM collection_id THEN 'id_mismatch'
    END AS reason,
    coalesce(strlen(payload), 0) AS file_size, own_id AS found_collection_id
FROM broker_fields
