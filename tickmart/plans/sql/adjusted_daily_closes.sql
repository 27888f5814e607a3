-- uses: daily_prices
WITH latest AS (
    SELECT stock_code, price_date, try_cast(close_price::TEXT AS DECIMAL(18, 2)) AS latest_close,
        collection_id
    FROM silver_bars
    WHERE latest_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, price_date ORDER BY processed_at DESC,
        silver_path DESC) = 1
)
SELECT stock_code, price_date, close_price AS mart_close, latest_close, latest.collection_id,
    latest_close::DOUBLE / nullif(close_price, 0) AS ratio
FROM daily_prices JOIN latest USING (stock_code, price_date)
WHERE latest_close <> close_price
