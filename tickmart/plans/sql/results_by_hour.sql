-- uses: current_quality_results
FROM (SELECT *, date_trunc('hour', checked_at) + to_hours(unnest([0, 1])) AS check_at
    FROM current_quality_results)
WHERE checked_at <= check_at
