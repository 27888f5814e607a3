-- uses: file_listings loadable_files
SELECT source, silver_path,
    (fact_key IS NOT NULL AND row_number()
        OVER (PARTITION BY source, fact_key ORDER BY processed_at,
            silver_path) = 1)::BIGINT AS fact_rows,
    (fact_key IS NOT NULL)::BIGINT AS ledger_marks
FROM (SELECT DISTINCT source, silver_path FROM file_listings WHERE lookback IS NOT NULL)
LEFT JOIN loadable_files USING (source, silver_path)
