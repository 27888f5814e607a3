WITH marks AS (
    SELECT source, dag_id, run_id, min(loaded_at) AS marked_at,
        row_number() OVER (PARTITION BY source, silver_path ORDER BY min(loaded_at), dag_id,
            run_id) AS turn
    FROM load_ledger
    GROUP BY source, silver_path, dag_id, run_id
)
SELECT source, dag_id, run_id, count(*) AS file_count,
    count(*) FILTER (turn = 1) AS first_marked_count,
    min(marked_at) AS first_mark_at, max(marked_at) AS last_mark_at
FROM marks
GROUP BY ALL
