-- uses: filing_entries
WITH seen AS (
    SELECT 1 AS load, row_number() OVER (ORDER BY processed_at, silver_path) AS load_no, stock_code,
        stock_name,
        market_division_code, market_name, industry_name
    FROM silver_quotes
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY processed_at, silver_path, price_date), stock_code,
        stock_name, market_division_code, NULL, NULL
    FROM silver_bars
    UNION ALL
    SELECT 3, load_no, stock_code, coalesce(entry.corp_name, stock_code), NULL, NULL, NULL
    FROM filing_entries
), firsts AS (
    FROM seen WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY load, load_no) = 1
)
SELECT stock_code, row_number() OVER (ORDER BY load, stock_code) AS stock_id, stock_name,
    market_division_code,
    market_name, industry_name, ['quotes', 'bars', 'disclosures'][load] AS first_load
FROM firsts
