-- uses: clean_titles title_hits title_companies
-- Scope, driving factor and direction of every clean title, with the evidence still as lists.
WITH companies AS (
    SELECT silver_path, list(company_term ORDER BY term_no) AS terms FROM title_companies
    GROUP BY ALL
), aliases AS (
    SELECT silver_path, list(alias ORDER BY hit_no) FILTER (kind = 'factor') AS factors,
        list(alias ORDER BY hit_no) FILTER (kind = 'sector') AS sectors,
        list(alias ORDER BY hit_no) FILTER (kind = 'factor' AND is_hint) AS hints
    FROM (SELECT *, alias IN (SELECT term FROM title_rules r WHERE r.kind = 'macro_hint') AS is_hint
        FROM title_hits)
    GROUP BY ALL
), strongest AS (
    SELECT silver_path, target, list(alias ORDER BY hit_no) AS its_aliases
    FROM title_hits WHERE kind = 'factor' GROUP BY silver_path, target
    QUALIFY row_number() OVER (PARTITION BY silver_path ORDER BY count(*) DESC, target) = 1
), signals AS (
    SELECT silver_path, kind[1:8] AS side, term,
        min(rule_no) FILTER (kind LIKE '%pattern') AS pattern_no
    FROM clean_titles JOIN title_rules ON CASE
        WHEN kind IN ('positive_pattern', 'negative_pattern')
            THEN regexp_matches(standardized_title, regex, 'i')
        WHEN kind IN ('positive_word', 'negative_word') THEN list_contains(tokens, term) END
    GROUP BY ALL
), sides AS (
    SELECT silver_path, list(term ORDER BY pattern_no NULLS LAST, term)
        FILTER (side = 'positive') AS good,
        list(term ORDER BY pattern_no NULLS LAST, term) FILTER (side = 'negative') AS bad
    FROM signals GROUP BY ALL
)
SELECT silver_path, standardized_title,
    CASE WHEN terms IS NOT NULL THEN '기업' WHEN hints IS NULL AND sectors IS NOT NULL THEN '섹터'
        ELSE '시장전체' END AS impact_scope,
    coalesce(terms, hints, sectors, factors[1:3]) AS scope_evidence,
    coalesce(target, if(sectors IS NULL, NULL, '산업수요/공급망')) AS driver_category,
    coalesce(its_aliases, sectors)[1:5] AS driver_evidence,
    if(good IS NULL, if(bad IS NULL, 'neutral', 'negative'),
        if(bad IS NULL, 'positive', 'mixed')) AS impact_direction,
    if(impact_direction = 'mixed', list_concat(good[1:3], bad[1:3]),
        coalesce(good, bad)[1:5]) AS direction_evidence
FROM clean_titles
LEFT JOIN companies USING (silver_path) LEFT JOIN aliases USING (silver_path)
LEFT JOIN strongest USING (silver_path) LEFT JOIN sides USING (silver_path)
