-- uses: title_verdicts current_nodes
WITH labels AS (
    SELECT 'silver' AS origin, silver_path, unnest(['scope', 'driver', 'direction']) AS task,
        unnest([label_scope, label_driver, label_direction]) AS expected
    FROM silver_articles
    UNION ALL
    SELECT 'graph', src_id, relation[5:], arg_max(dst_id[strpos(dst_id, '::') + 2:], line_no)
    FROM graph_edges
    WHERE relation IN ('has_scope', 'has_driver', 'has_direction')
    GROUP BY src_id, relation
), counts AS (
    SELECT origin, task, expected,
        CASE task WHEN 'scope' THEN impact_scope WHEN 'driver'
            THEN coalesce(driver_category, 'other') ELSE impact_direction END AS predicted,
        count(*) AS article_count
    FROM labels JOIN title_verdicts USING (silver_path)
    WHERE expected IS NOT NULL
    GROUP BY ALL
)
SELECT *, article_count / sum(article_count) OVER (PARTITION BY origin, task, expected) AS share
FROM counts
