-- uses: price_timeline
SELECT stock_code, price_at, price_date, current_price, change_rate, volume_accumulated,
    collection_id FROM price_timeline
