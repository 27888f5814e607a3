-- uses: daily_prices flatten_daily_bars
WITH known AS (
    SELECT stock_code, first(stock_name ORDER BY processed_at, silver_path,
        price_date) AS known_name, true AS is_known
    FROM silver_bars GROUP BY stock_code
), typed AS (
    SELECT stock_code, price_date,
        if(is_known, known_name,
            first(stock_name) OVER (PARTITION BY stock_code ORDER BY collected_at, collection_id,
                position)) AS stock_name,
        try_cast(COLUMNS('(open|high|low|close)_price')::TEXT AS DECIMAL(18, 2)),
        try_cast(change_rate::TEXT AS DECIMAL(9, 4)) AS change_rate,
        try_cast(volume_accumulated AS BIGINT) AS volume_accumulated,
        try_cast(trade_amount_accumulated::TEXT AS DECIMAL(18, 2)) AS trade_amount_accumulated,
        collection_id, collected_at, position
    FROM flatten_daily_bars LEFT JOIN known USING (stock_code)
)
SELECT * EXCLUDE (source), false AS is_new FROM daily_prices
UNION ALL
SELECT * EXCLUDE (position), true
FROM typed ANTI JOIN daily_prices USING (stock_code, price_date)
WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code, price_date ORDER BY collected_at, collection_id,
    position) = 1
