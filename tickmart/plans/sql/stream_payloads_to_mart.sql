-- uses: collect_quotes
SELECT stock_code, price_at, collection_id,
    try_cast(current_price::TEXT AS DECIMAL(18, 2)) AS current_price,
    count(*) OVER rivals AS file_count, count(*) OVER rivals AS ledger_marks,
    price_at = max(price_at) OVER (PARTITION BY stock_code) AS is_latest
FROM collect_quotes
WHERE stock_code IS NOT NULL
WINDOW rivals AS (PARTITION BY stock_code, price_at)
QUALIFY collection_id = min(collection_id) OVER rivals
