-- uses: extract_company_terms
WITH RECURSIVE links AS (
    SELECT DISTINCT a.company_term, b.company_term AS other
    FROM extract_company_terms a JOIN extract_company_terms b USING (silver_path)
), reach (company_term, other) AS (
    FROM links
    UNION
    SELECT reach.company_term, links.other FROM reach JOIN links ON links.company_term = reach.other
), grouped AS (
    SELECT company_term, min(other) AS group_term, count(*) AS group_size FROM reach GROUP BY ALL
)
SELECT company_term, group_term, group_size, count(DISTINCT article_id) AS article_count
FROM grouped JOIN extract_company_terms USING (company_term)
JOIN silver_articles USING (silver_path)
GROUP BY ALL
