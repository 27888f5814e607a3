-- uses: file_listings loadable_files
WITH firsts AS (
    FROM file_listings
    WHERE loaded_at IS NULL AND lookback IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, silver_path ORDER BY created_date,
        collection_id, place) = 1
), held AS (
    SELECT DISTINCT source, fact_key, true AS is_held FROM loadable_files
    SEMI JOIN load_ledger USING (source, silver_path)
), taken AS (
    SELECT *, row_number()
        OVER (PARTITION BY source, fact_key ORDER BY created_date, collection_id, place) AS turn
    FROM firsts LEFT JOIN loadable_files USING (source, silver_path)
    LEFT JOIN held USING (source, fact_key)
)
SELECT source, created_date, count(*) AS file_count,
    count(fact_key) FILTER (turn = 1 AND is_held IS NULL) AS inserted_count,
    count(fact_key) - inserted_count AS superseded_count,
    count(*) - count(fact_key) AS rejected_count
FROM taken
GROUP BY source, created_date
