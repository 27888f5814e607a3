-- uses: file_listings
WITH written AS (
    SELECT silver_path, count(*) AS row_count, nullif(concat_ws(', ',
        if(bool_or(stock_code IS NULL), 'stock_code', NULL),
        if(bool_or(price_at IS NULL), 'price_at', NULL),
        if(bool_or(current_price IS NULL OR isnan(current_price)), 'current_price', NULL),
        if(bool_or(collection_id IS NULL), 'collection_id', NULL)), '') AS null_columns
    FROM (SELECT DISTINCT * FROM silver_quotes) GROUP BY silver_path
), listed AS (
    SELECT DISTINCT silver_path FROM file_listings WHERE source = 'broker_quote'
)
SELECT silver_path, if(w.row_count > 0 AND null_columns IS NULL, 'pass', 'fail') AS status,
    CASE WHEN w.row_count IS NULL THEN 'missing_file' WHEN null_columns IS NOT NULL
        THEN 'null_values' END AS reason,
    coalesce(w.row_count, 0) AS row_count, null_columns, listed.silver_path IS NOT NULL AS is_listed
FROM written w FULL JOIN listed USING (silver_path)
