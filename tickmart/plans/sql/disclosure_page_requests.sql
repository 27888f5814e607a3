WITH accepted AS (
    SELECT DISTINCT collection_id, page_no, request.params AS params, response.body.total_count,
        greatest(coalesce(response.body.total_page, 1), 1) AS total_page
    FROM disclosure_pages
    WHERE response.body.status IN ('000', '013')
), wanted AS (
    SELECT * EXCLUDE (page_no), unnest(generate_series(1, total_page))::INT AS page_no FROM accepted
    WHERE accepted.page_no = 1
)
SELECT collection_id, page_no, total_page, total_count, params.bgn_de, params.end_de,
    coalesce(nullif(params.last_reprt_at, ''), 'Y') AS last_reprt_at,
    coalesce(nullif(params.sort, ''), 'date') AS sort,
    coalesce(nullif(params.sort_mth, ''), 'desc') AS sort_mth,
    coalesce(nullif(params.page_count, ''), '100') AS page_count,
    EXISTS (FROM accepted a
        WHERE a.collection_id = w.collection_id AND a.page_no = w.page_no) AS is_collected
FROM wanted w
