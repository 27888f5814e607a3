-- The distinct quotes that have a stock. Casts via text start from the shortest decimal form.
SELECT DISTINCT * REPLACE (
    try_cast(current_price::TEXT AS DECIMAL(18, 2)) AS current_price,
    try_cast(open_price::TEXT AS DECIMAL(18, 2)) AS open_price,
    try_cast(high_price::TEXT AS DECIMAL(18, 2)) AS high_price,
    try_cast(low_price::TEXT AS DECIMAL(18, 2)) AS low_price,
    try_cast(change_rate::TEXT AS DECIMAL(9, 4)) AS change_rate,
    try_cast(trade_amount_accumulated::TEXT AS DECIMAL(18, 2)) AS trade_amount_accumulated)
FROM silver_quotes
WHERE stock_code IS NOT NULL
