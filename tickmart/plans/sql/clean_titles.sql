-- uses: current_nodes
-- The standardized titles and tokens of silver articles and, by node id, of the graph's articles.
-- DuckDB has no table of HTML names, so only those common in headlines are decoded here.
WITH titles AS (
    SELECT silver_path, coalesce(title, '') AS title FROM silver_articles
    UNION ALL
    SELECT node_id, label FROM current_nodes WHERE node_type = 'article'
), decoded AS (
    SELECT silver_path, coalesce(array_to_string(list_transform(regexp_extract_all(title,
        '&#?\w+;|&|[^&]+'), lambda piece: CASE
        WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
        WHEN regexp_full_match(piece, '&#[xX][0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INT)
        ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
            '&nbsp;': ' ',
            '&lsquo;': '‘', '&rsquo;': '’', '&ldquo;': '“', '&rdquo;': '”', '&hellip;': '…',
            '&middot;': '·',
            '&uarr;': '↑', '&darr;': '↓'}[piece], piece) END), ''), '') AS title
    FROM titles
), cut AS (
    SELECT silver_path, trim(regexp_replace(regexp_replace(regexp_replace(
        title, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), '[-|] ?가상일보.*', ''), '(?i)\| ?QX.*',
        '')) AS standardized_title
    FROM decoded
)
SELECT *, regexp_extract_all(standardized_title, '[가-힣A-Za-z0-9%+-]{2,}') AS tokens FROM cut
