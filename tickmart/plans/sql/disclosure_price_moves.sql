-- uses: collect_disclosures daily_prices
WITH closes AS (
    SELECT event_id, stock_code, event_date,
        arg_max(close_price, price_date) FILTER (price_date < event_date) AS close_before,
        list(close_price ORDER BY price_date) FILTER (price_date >= event_date) AS later
    FROM collect_disclosures LEFT JOIN daily_prices USING (stock_code)
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (later), later[1] AS close_first, later[5] AS close_fifth,
    (close_first - close_before)::DOUBLE / nullif(close_before, 0) AS move_first,
    (close_fifth - close_before)::DOUBLE / nullif(close_before, 0) AS move_fifth
FROM closes
