-- uses: price_timeline collect_quotes
WITH mart AS (
    SELECT stock_code, stock_name, price_at, current_price, false AS is_new FROM price_timeline
    UNION ALL
    SELECT stock_code, stock_name, price_at, try_cast(current_price::TEXT AS DECIMAL(18, 2)), true
    FROM collect_quotes ANTI JOIN price_timeline USING (stock_code, price_at)
    WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, price_at ORDER BY collection_id) = 1
)
SELECT stock_code, first(stock_name ORDER BY is_new, price_at) AS stock_name,
    count(*) AS quote_count,
    count(*) FILTER (is_new) AS new_count, max(price_at) AS last_trade_at,
    arg_max(current_price, price_at) AS last_close_price
FROM mart
GROUP BY stock_code
