-- uses: daily_prices
WITH ranked AS (
    SELECT *, (row_number()
        OVER (PARTITION BY stock_code ORDER BY price_date DESC))::INT AS price_rank,
        max(price_date) OVER (PARTITION BY stock_code) AS latest
    FROM daily_prices
)
SELECT range_name, stock_code, price_date AS trade_date, price_rank, stock_name, open_price,
    high_price, low_price,
    close_price, volume_accumulated AS volume, change_rate AS price_change_rate
FROM (SELECT *, unnest(['1d', '5d', '1m', '6m']) AS range_name FROM ranked)
WHERE CASE range_name
    WHEN '1d' THEN price_rank = 1
    WHEN '5d' THEN price_rank <= 5
    WHEN '1m' THEN price_date >= latest - INTERVAL 1 MONTH
    ELSE price_date >= latest - INTERVAL 6 MONTH END
