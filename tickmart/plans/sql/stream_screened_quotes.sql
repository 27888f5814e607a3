-- uses: typed_quotes offered_files
SELECT stock_code, price_at, current_price, collection_id, silver_path
FROM typed_quotes
WHERE silver_path IN (
    SELECT silver_path FROM offered_files WHERE source = 'broker_quote' AND status = 'pass')
QUALIFY row_number() OVER (PARTITION BY stock_code, price_at ORDER BY processed_at, silver_path) = 1
