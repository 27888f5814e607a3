-- uses: scoped_events
WITH kept AS (
    SELECT *
    FROM (SELECT DISTINCT stock_code AS requested_stock FROM silver_bars
        WHERE close_price IS NOT NULL)
    JOIN scoped_events ON stock_code = requested_stock OR event_scope = 'market'
    QUALIFY row_number() OVER (PARTITION BY requested_stock, scope ORDER BY event_at DESC,
        event_id DESC) <= 20
)
SELECT requested_stock, event_id, scope,
    (row_number() OVER (PARTITION BY requested_stock ORDER BY scope_order, event_at DESC,
        event_id DESC))::INT AS position,
    event_at, event_title, event_url, driver_category, impact_direction
FROM kept
