-- Each distinct write of a check result; checked_at is null if the file cannot be read.
WITH writes AS (
    SELECT DISTINCT result_path, written_at, if(json_valid(result_json), result_json, NULL) AS doc
    FROM quality_files
)
SELECT result_path, written_at, (doc ->> '$.dag_id') AS dag_id, (doc ->> '$.run_id') AS run_id,
    (doc ->> '$.task_id') AS task_id,
    (doc ->> '$.source') AS source, (doc ->> '$.stage') AS stage,
    (doc ->> '$.check_name') AS check_name,
    (doc ->> '$.status') AS status, (doc ->> '$.message') AS message,
    try_cast(regexp_extract(doc ->> '$.checked_at', '^([\d-]{10}T[\d:]{8}(\.\d+)?)\+09:00$',
        1) AS TIMESTAMP) AS checked_at,
    status IS DISTINCT FROM 'pass' AS is_failure
FROM writes
