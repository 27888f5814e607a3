-- uses: classify_titles
SELECT silver_path, driver_category, driver_evidence FROM classify_titles
