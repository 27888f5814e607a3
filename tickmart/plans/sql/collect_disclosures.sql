-- uses: filing_entries
SELECT 'filings:' || disclosure_id AS event_id, stock_code,
    if(stock_code IS NULL, NULL,
        coalesce(first(entry.corp_name) OVER (PARTITION BY stock_code ORDER BY load_no),
            stock_code)) AS stock_name,
    if(stock_code IS NULL, 'unmatched', 'stock') AS event_scope, event_date::TIMESTAMP AS event_at,
    event_date,
    entry.report_nm AS event_title, nullif(entry.rm, '') AS event_summary, collection_id
FROM filing_entries
QUALIFY load_no = min(load_no) OVER (PARTITION BY disclosure_id, stock_code)
