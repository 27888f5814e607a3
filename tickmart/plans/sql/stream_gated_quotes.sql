-- uses: collect_quotes
SELECT collection_id, stock_code, price_at, silver_status = 'pass' AS is_marked,
    silver_status = 'pass' AND collection_id = min(collection_id) OVER rivals AS is_served,
    if(silver_status = 'fail' AND stock_code IS NOT NULL, 'null_values', NULL) AS held_for
FROM collect_quotes
WINDOW rivals AS (PARTITION BY stock_code, price_at, silver_status)
