-- uses: collect_disclosures daily_prices price_checkpoints
SELECT stock_code, (row_number()
    OVER (PARTITION BY stock_code ORDER BY event_date DESC, event_id DESC))::INT AS card_no,
    '미분류' AS scope, event_date AS card_date, coalesce(nullif(event_title, ''), '제목 없음') AS title,
    NULL AS note, event_id
FROM collect_disclosures SEMI JOIN daily_prices USING (stock_code)
QUALIFY card_no <= 20
UNION ALL
SELECT stock_code, point_no, '가격', trade_date, trade_date || ' 가격 ' || price_text || ' 구간', note,
    NULL
FROM price_checkpoints ANTI JOIN collect_disclosures USING (stock_code)
WHERE range_name = '1m'
