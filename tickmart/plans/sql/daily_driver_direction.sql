-- uses: classified_articles
SELECT published_date, driver_category, count(*) AS article_count,
    count(*) FILTER (impact_direction = 'positive') AS positive_count,
    count(*) FILTER (impact_direction = 'negative') AS negative_count,
    count(*) FILTER (impact_direction = 'mixed') AS mixed_count,
    count(*) FILTER (impact_direction = 'neutral') AS neutral_count,
    (positive_count - negative_count) / article_count AS balance
FROM classified_articles
GROUP BY published_date, driver_category
