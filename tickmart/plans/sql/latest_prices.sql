-- uses: price_timeline
SELECT stock_code, price_at AS trade_date,
    (row_number() OVER (ORDER BY price_at DESC, stock_code DESC))::INT AS position, stock_name,
    open_price, high_price, low_price, current_price AS close_price, volume_accumulated AS volume,
    change_rate AS price_change_rate
FROM price_timeline
QUALIFY position <= 10
