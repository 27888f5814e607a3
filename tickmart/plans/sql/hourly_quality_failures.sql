-- uses: results_by_hour
SELECT check_at, result_path, dag_id, run_id, task_id, source, stage, check_name, status, message,
    checked_at
FROM results_by_hour
WHERE is_failure
