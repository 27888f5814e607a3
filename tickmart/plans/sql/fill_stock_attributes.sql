WITH held AS (
    SELECT stock_code, stock_name, market_division_code FROM silver_bars
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY processed_at, silver_path,
        price_date) = 1
), offered AS (
    SELECT stock_code,
        any_value(COLUMNS('stock_name|market_division_code|market_name|industry_name')
            ORDER BY processed_at, silver_path)
    FROM silver_quotes WHERE stock_code IS NOT NULL GROUP BY stock_code
)
SELECT stock_code, coalesce(h.stock_name, o.stock_name) AS stock_name,
    coalesce(h.market_division_code, o.market_division_code) AS market_division_code, market_name,
    industry_name,
    CASE
        WHEN h.stock_code IS NULL THEN 'inserted'
        WHEN coalesce(market_name, industry_name, if(h.stock_name IS NULL, o.stock_name, NULL),
            if(h.market_division_code IS NULL, o.market_division_code, NULL)) IS NOT NULL
                THEN 'filled'
        ELSE 'unchanged'
    END AS action
FROM held h FULL JOIN offered o USING (stock_code)
