-- uses: scoped_events
SELECT event_date, scope, scope_order, count(event_id) AS event_count
FROM (
    SELECT DISTINCT event_date, unnest(['시장전체', '섹터', '기업', '미분류']) AS scope,
        unnest([1, 2, 3, 4]) AS scope_order
    FROM scoped_events
)
LEFT JOIN scoped_events USING (event_date, scope, scope_order)
GROUP BY ALL
