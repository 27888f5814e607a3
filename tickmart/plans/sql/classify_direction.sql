-- uses: classify_titles
SELECT silver_path, impact_direction, direction_evidence FROM classify_titles
