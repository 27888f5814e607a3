-- uses: price_ranges
WITH noted AS (
    SELECT *, CASE 1
        WHEN row_number() OVER (chart ORDER BY close_price DESC, trade_date) THEN 'high'
        WHEN row_number() OVER (chart ORDER BY close_price, trade_date) THEN 'low'
        WHEN price_rank THEN 'latest' END AS note
    FROM price_ranges
    WINDOW chart AS (PARTITION BY stock_code, range_name)
)
SELECT stock_code, range_name, trade_date,
    (row_number() OVER (PARTITION BY stock_code, range_name ORDER BY trade_date))::INT AS point_no,
    note, close_price,
    if(close_price < 0, '-', '') || format('{:,}', trunc(abs(close_price))::BIGINT)
        || rtrim(rtrim(right(close_price::TEXT, 3), '0'), '.') || '원' AS price_text
FROM noted
WHERE note IS NOT NULL
