-- uses: scoped_events
SELECT event_id, stock_code, scope,
    coalesce(nullif(standardized_title, ''), nullif(event_title, ''), '제목 없음') AS title,
    event_date::TEXT AS meta,
    coalesce(scope_evidence, driver_evidence, direction_evidence) AS evidence,
    [chip FOR chip IN [impact_direction, driver_category, matched_entities] IF chip <> ''] AS chips,
    event_url
FROM scoped_events
