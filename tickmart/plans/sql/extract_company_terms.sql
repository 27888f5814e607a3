-- uses: title_companies
FROM title_companies SEMI JOIN silver_articles USING (silver_path)
