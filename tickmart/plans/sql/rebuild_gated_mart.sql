-- uses: offered_files stream_screened_quotes
WITH passed AS (
    SELECT silver_path FROM offered_files WHERE status = 'pass'
), bars AS (
    SELECT silver_path FROM silver_bars SEMI JOIN passed USING (silver_path)
    WHERE try_cast(close_price::TEXT AS DECIMAL(18, 2)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, price_date
        ORDER BY processed_at, silver_path) = 1
), articles AS (
    SELECT silver_path FROM silver_articles SEMI JOIN passed USING (silver_path)
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY processed_at, silver_path) = 1
), facts AS (
    SELECT silver_path, count(*) AS fact_rows
    FROM (SELECT silver_path FROM stream_screened_quotes UNION ALL FROM bars UNION ALL FROM articles)
    GROUP BY silver_path
)
SELECT source, silver_path, status, null_columns, coalesce(fact_rows, 0) AS fact_rows
FROM offered_files LEFT JOIN facts USING (silver_path)
