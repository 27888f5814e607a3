-- uses: file_listings
SELECT source, created_date, collection_id, count(silver_path) AS expected_count,
    coalesce(list(silver_path ORDER BY place)
        FILTER (silver_path IS NOT NULL AND loaded_at IS NULL), []) AS missing_paths,
    count(*) FILTER (mark_count > 1) AS double_marked_count,
    if(len(missing_paths) = 0, 'pass', 'fail') AS status
FROM silver_manifests LEFT JOIN file_listings USING (source, created_date, collection_id)
GROUP BY source, created_date, collection_id
