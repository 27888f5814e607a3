-- uses: classified_articles title_hits daily_prices
WITH tone AS (
    SELECT sector, published_date, count(*) AS article_count,
        count(*) FILTER (impact_direction = 'positive') AS positive_count,
        count(*) FILTER (impact_direction = 'negative') AS negative_count
    FROM classified_articles
    JOIN (SELECT DISTINCT silver_path, target AS sector FROM title_hits
        WHERE kind = 'sector') USING (silver_path)
    GROUP BY ALL
), industries AS (
    SELECT stock_code, any_value(industry_name ORDER BY processed_at, silver_path) AS sector
    FROM silver_quotes GROUP BY ALL
), moves AS (
    SELECT sector, price_date AS published_date, count(change_rate) AS stocks,
        (sum(change_rate) * 10000)::BIGINT AS units
    FROM daily_prices JOIN industries USING (stock_code)
    GROUP BY ALL
)
SELECT tone.*, coalesce(stocks, 0) AS stock_count,
    (sign(units) * ((2 * abs(units) + stocks) // (2 * stocks)) * 0.0001)::DECIMAL(9,
        4) AS mean_change_rate
FROM tone LEFT JOIN moves USING (sector, published_date)
