-- uses: event_timeline
SELECT *, coalesce(impact_scope, '미분류') AS scope,
    list_position(['시장전체', '섹터', '기업', '미분류'], scope) AS scope_order
FROM event_timeline
