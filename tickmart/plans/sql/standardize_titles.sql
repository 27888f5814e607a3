-- uses: clean_titles
SELECT silver_path, standardized_title, standardized_title IS DISTINCT FROM title AS is_changed
FROM silver_articles JOIN clean_titles USING (silver_path)
