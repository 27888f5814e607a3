-- uses: results_by_hour
SELECT check_at, source, stage, status, count(*) AS result_count FROM results_by_hour GROUP BY ALL
