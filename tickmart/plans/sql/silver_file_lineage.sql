-- uses: written_files file_listings
WITH listed AS (
    SELECT source, silver_path, count(DISTINCT created_date || collection_id) AS manifests,
        min(created_at) AS first_listed_at
    FROM file_listings GROUP BY ALL
), marks AS (
    FROM load_ledger QUALIFY row_number()
        OVER (PARTITION BY source, silver_path ORDER BY loaded_at, dag_id, run_id) = 1
)
SELECT source, silver_path, collection_id, processed_at, coalesce(manifests, 0) AS manifest_count,
    first_listed_at,
    loaded_at, dag_id, run_id,
    CASE
        WHEN collection_id IS NULL THEN 'no_file'
        WHEN loaded_at IS NOT NULL THEN 'loaded'
        WHEN manifests > 0 THEN 'listed'
        ELSE 'written'
    END AS stage
FROM written_files FULL JOIN listed USING (source, silver_path)
FULL JOIN marks USING (source, silver_path)
