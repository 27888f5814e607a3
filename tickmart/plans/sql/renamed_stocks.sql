-- uses: price_timeline
WITH latest AS (
    SELECT stock_code, stock_name AS latest_name, price_at AS quoted_at
    FROM silver_quotes
    WHERE stock_name <> ''
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY processed_at DESC,
        silver_path DESC) = 1
)
SELECT DISTINCT stock_code, stock_name AS mart_name, latest_name, quoted_at
FROM price_timeline JOIN latest USING (stock_code)
WHERE stock_name IS DISTINCT FROM latest_name
