-- uses: classified_articles title_companies price_timeline
WITH mentions AS (
    SELECT article_id, stock_code, published_at, impact_direction
    FROM classified_articles JOIN title_companies USING (silver_path)
    JOIN (SELECT DISTINCT stock_code, stock_name FROM price_timeline) ON stock_name = company_term
), priced AS (
    FROM price_timeline WHERE current_price IS NOT NULL
)
SELECT m.*, b.price_at AS before_at, b.current_price AS before_price, a.price_at AS after_at,
    a.current_price AS after_price,
    a.current_price - b.current_price AS price_change
FROM mentions m
ASOF LEFT JOIN priced b ON b.stock_code = m.stock_code AND b.price_at <= m.published_at
ASOF LEFT JOIN priced a ON a.stock_code = m.stock_code AND a.price_at > m.published_at
