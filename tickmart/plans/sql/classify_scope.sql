-- uses: classify_titles
SELECT silver_path, impact_scope, scope_evidence FROM classify_titles
