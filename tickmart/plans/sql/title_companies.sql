-- uses: clean_titles graph_alias_map
SELECT silver_path, token AS company_term,
    (row_number() OVER (PARTITION BY silver_path ORDER BY min(place)))::INT AS term_no
FROM (SELECT silver_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM clean_titles)
WHERE length(token) >= 3
    AND EXISTS (FROM title_rules WHERE kind = 'company_suffix' AND ends_with(token, term))
    AND token NOT IN (SELECT term FROM title_rules WHERE kind = 'company_exclude')
    AND token NOT IN (SELECT alias FROM graph_alias_map)
GROUP BY silver_path, token
