-- uses: typed_quotes
SELECT stock_code, price_at,
    first(stock_name) OVER (PARTITION BY stock_code ORDER BY processed_at,
        silver_path) AS stock_name,
    price_date, current_price, open_price, high_price, low_price, change_rate, volume_accumulated,
    trade_amount_accumulated, source, collection_id, collected_at
FROM typed_quotes
QUALIFY row_number() OVER (PARTITION BY stock_code, price_at ORDER BY processed_at, silver_path) = 1
