-- uses: written_files file_listings
SELECT source, collection_id, max(processed_at) AS created_at,
    max(processed_at)::DATE AS created_date,
    list(silver_path ORDER BY silver_path) AS silver_paths, count(*) AS file_count
FROM written_files ANTI JOIN file_listings USING (source, silver_path)
ANTI JOIN load_ledger USING (source, silver_path)
GROUP BY source, collection_id
