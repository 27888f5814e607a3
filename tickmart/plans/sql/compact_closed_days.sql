-- uses: price_timeline
SELECT price_at::DATE AS trade_day, count(*) AS row_count, count(DISTINCT stock_code) AS stock_count,
    sum(current_price) AS price_total, 1::BIGINT AS folder_count
FROM price_timeline
GROUP BY 1
