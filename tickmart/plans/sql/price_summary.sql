-- uses: price_ranges
WITH figures AS (
    SELECT stock_code, range_name, count(*) AS bar_count, min(close_price) AS min_close,
        max(close_price) AS max_close,
        arg_min(close_price, trade_date) AS first_close,
        arg_max(close_price, trade_date) AS last_close,
        greatest(0.18 * greatest(max_close - min_close, 1)::DOUBLE, 0.03 * max_close::DOUBLE,
            1) AS padding
    FROM price_ranges GROUP BY stock_code, range_name
)
SELECT * EXCLUDE (padding), last_close - first_close AS change_value,
    if(change_value >= 0, 'up', 'down') AS trend,
    greatest(min_close - padding, 0) AS axis_min, max_close + padding AS axis_max
FROM figures
