-- uses: scoped_events
WITH kept AS (
    SELECT *, (row_number()
        OVER (PARTITION BY scope ORDER BY event_at DESC, event_id DESC,
            stock_code NULLS LAST))::INT AS scope_rank
    FROM scoped_events QUALIFY scope_rank <= 20
)
SELECT scope, scope_rank, (row_number() OVER (ORDER BY scope_order, scope_rank))::INT AS position,
    event_id, stock_code,
    event_scope, event_at, event_title, driver_category, impact_direction, matched_entities
FROM kept
