-- uses: classify_titles
FROM silver_articles JOIN classify_titles USING (silver_path, article_id)
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY processed_at, silver_path) = 1
