-- uses: title_hits
FROM title_hits SEMI JOIN silver_articles USING (silver_path)
