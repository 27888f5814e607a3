-- uses: quote_outcomes
WITH kept AS (
    SELECT *, list_transform(
        json_extract_string(output,
            ['stck_prpr', 'stck_oprc', 'stck_hgpr', 'stck_lwpr', 'stck_sdpr', 'prdy_vrss',
            'prdy_ctrt', 'acml_vol', 'acml_tr_pbmn', 'per', 'pbr', 'eps', 'bps']),
        lambda t: if(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)) AS n
    FROM quote_outcomes
    WHERE outcome = 'silver'
)
SELECT collection_id, (doc ->> '$.source') AS source,
    (doc ->> '$.stock.stock_code') AS stock_code, (doc ->> '$.stock.stock_name') AS stock_name,
    (doc ->> '$.stock.market_division_code') AS market_division_code,
    (output ->> 'rprs_mrkt_kor_name') AS market_name, (output ->> 'bstp_kor_isnm') AS industry_name,
    collected_at AS price_at, collected_at::DATE AS price_date, collected_at,
    n[1] AS current_price, n[2] AS open_price, n[3] AS high_price, n[4] AS low_price,
    n[5] AS base_price,
    n[6] AS change_value, n[7] AS change_rate, n[8] AS volume_accumulated,
    n[9] AS trade_amount_accumulated,
    n[10] AS per, n[11] AS pbr, n[12] AS eps, n[13] AS bps,
    CASE output ->> 'temp_stop_yn' WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_trading_halted,
    CASE output ->> 'crdt_able_yn' WHEN 'Y' THEN true WHEN 'N'
        THEN false END AS is_credit_available,
    if(stock_code IS NULL OR n[1] IS NULL, 'fail', 'pass') AS silver_status
FROM kept
