WITH priced AS (
    SELECT stock_code, price_at AS priced_at, current_price AS last_price, change_rate,
        volume_accumulated
    FROM silver_quotes
    WHERE isfinite(current_price)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY price_at DESC, processed_at,
        silver_path) = 1
)
FROM (SELECT stock_code, max(price_at) AS last_price_at FROM silver_quotes
    WHERE stock_code IS NOT NULL GROUP BY ALL)
LEFT JOIN priced USING (stock_code)
