WITH typed AS (
    SELECT stock_code, price_date,
        first(stock_name) OVER (PARTITION BY stock_code ORDER BY processed_at, silver_path,
            price_date) AS stock_name,
        try_cast(COLUMNS('(open|high|low|close)_price')::TEXT AS DECIMAL(18, 2)),
        try_cast(change_rate::TEXT AS DECIMAL(9, 4)) AS change_rate, volume_accumulated,
        try_cast(trade_amount_accumulated::TEXT AS DECIMAL(18, 2)) AS trade_amount_accumulated,
        source, collection_id, collected_at, processed_at, silver_path
    FROM silver_bars
)
SELECT * EXCLUDE (processed_at, silver_path)
FROM typed
WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code, price_date ORDER BY processed_at,
    silver_path) = 1
