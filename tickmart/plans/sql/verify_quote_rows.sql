WITH quote_files AS (
    SELECT DISTINCT silver_path, stock_code, price_at, collection_id, processed_at,
        silver_path IN (SELECT silver_path FROM load_ledger
            WHERE source = 'broker_quote') AS is_marked
    FROM silver_quotes
), mart AS (
    SELECT stock_code, price_at,
        first(collection_id ORDER BY processed_at, silver_path) AS mart_collection_id
    FROM quote_files WHERE is_marked GROUP BY ALL
)
SELECT silver_path, stock_code, price_at, collection_id,
    if(mart_collection_id IS NULL, 'missing', 'superseded') AS problem,
    mart_collection_id, is_marked
FROM quote_files LEFT JOIN mart USING (stock_code, price_at)
WHERE mart_collection_id IS DISTINCT FROM collection_id
