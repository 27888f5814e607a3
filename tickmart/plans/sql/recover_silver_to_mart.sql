-- uses: file_listings loadable_files
WITH firsts AS (
    FROM file_listings
    WHERE loaded_at IS NULL AND lookback IS NOT NULL AND created_date BETWEEN '2025-03-25'
        AND '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY source, silver_path ORDER BY created_date,
        collection_id, place) = 1
), taken AS (
    SELECT *, row_number()
        OVER (PARTITION BY source ORDER BY created_date, collection_id, place) AS file_no
    FROM firsts LEFT JOIN loadable_files USING (source, silver_path)
    QUALIFY file_no <= 100
), held AS (
    SELECT DISTINCT source, fact_key, true AS is_held FROM loadable_files
    SEMI JOIN load_ledger USING (source, silver_path)
)
SELECT source, silver_path, file_no, collection_id, created_date,
    CASE
        WHEN fact_key IS NULL THEN 'rejected'
        WHEN is_held OR file_no > min(file_no) OVER (PARTITION BY source, fact_key)
            THEN 'superseded'
        ELSE 'inserted'
    END AS outcome
FROM taken LEFT JOIN held USING (source, fact_key)
