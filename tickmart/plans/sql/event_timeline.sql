-- uses: classified_articles collect_disclosures
SELECT 'news_rss:' || article_id AS event_id, NULL::TEXT AS stock_code, NULL::TEXT AS stock_name,
    'news' AS event_source_type,
    'market' AS event_scope, published_at AS event_at, published_date AS event_date,
    standardized_title AS event_title,
    description AS event_summary, article_url AS event_url, article_id AS source_record_id,
    collection_id, standardized_title,
    impact_scope, scope_evidence, driver_category, driver_evidence, impact_direction,
    direction_evidence, matched_entities
FROM classified_articles
UNION ALL BY NAME
SELECT *, 'disclosure' AS event_source_type, event_id[9:] AS source_record_id
FROM collect_disclosures
