-- uses: typed_quotes files_after_scheduled_run
SELECT stock_code, price_at,
    first(stock_name) OVER (PARTITION BY stock_code ORDER BY is_new, processed_at,
        silver_path) AS stock_name,
    price_date, current_price, open_price, high_price, low_price, change_rate, volume_accumulated,
    trade_amount_accumulated, collection_id, is_new
FROM typed_quotes JOIN files_after_scheduled_run USING (silver_path)
WHERE loader = 'broker_quote'
QUALIFY row_number() OVER (PARTITION BY stock_code, price_at ORDER BY is_new, processed_at,
    silver_path) = 1
