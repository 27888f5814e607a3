-- uses: filing_entries
SELECT event_date, disclosure_id, event_date::TIMESTAMP AS event_at, entry.corp_code,
    entry.corp_name, stock_code,
    nullif(entry.corp_cls, '') AS corp_cls, entry.report_nm AS report_name,
    nullif(entry.flr_nm, '') AS filer_name,
    nullif(entry.rm, '') AS remark, collection_id, count(*) OVER filing AS version_count
FROM filing_entries
WINDOW filing AS (PARTITION BY event_date, disclosure_id)
QUALIFY load_no = max(load_no) OVER filing
