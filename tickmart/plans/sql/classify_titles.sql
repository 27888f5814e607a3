-- uses: title_verdicts
SELECT silver_path, article_id, standardized_title,
    impact_scope, array_to_string(scope_evidence, ', ') AS scope_evidence,
    driver_category, array_to_string(driver_evidence, ', ') AS driver_evidence,
    impact_direction, array_to_string(direction_evidence, ', ') AS direction_evidence,
    nullif(array_to_string(list_filter(evidence, lambda value,
        place: list_position(evidence, value) = place), ', '), '') AS matched_entities
FROM (SELECT *, list_concat(scope_evidence, driver_evidence, direction_evidence) AS evidence
    FROM title_verdicts)
JOIN silver_articles USING (silver_path)
