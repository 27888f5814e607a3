-- uses: price_timeline
WITH kept AS (
    FROM (SELECT *, unnest([stock_code, '*']) AS requested_stock FROM price_timeline)
    QUALIFY row_number() OVER (PARTITION BY requested_stock ORDER BY price_at DESC,
        stock_code DESC) <= 240
)
SELECT requested_stock, stock_code, price_at AS trade_date,
    (row_number() OVER (PARTITION BY requested_stock ORDER BY price_at,
        stock_code))::INT AS position,
    current_price AS close_price, volume_accumulated AS volume, change_rate AS price_change_rate
FROM kept
