-- uses: broker_fields
WITH answers AS (
    SELECT *, json_extract(doc, '$.response.body.output2[*]') AS bars
    FROM broker_fields
    WHERE tr_id = 'FHKST03010100' AND rt_cd = '0' AND collected_at IS NOT NULL
        AND (doc ->> '$.stock.stock_code') IS NOT NULL
), entries AS (
    SELECT *, unnest(if(len(bars) = 0, [0], generate_series(1, len(bars)))) AS place FROM answers
), texts AS (
    SELECT *,
        if(place = 0, doc ->> '$.request.params.FID_INPUT_DATE_1',
            bars[place] ->> 'stck_bsop_date') AS day_text,
        list_transform(
            json_extract_string(bars[place],
                ['stck_oprc', 'stck_hgpr', 'stck_lwpr', 'stck_clpr', 'acml_vol', 'acml_tr_pbmn',
                    'prdy_ctrt']),
            lambda t: if(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)) AS n
    FROM entries
)
SELECT collection_id, place::INT AS position, (doc ->> '$.source') AS source,
    (doc ->> '$.stock.stock_code') AS stock_code, (doc ->> '$.stock.stock_name') AS stock_name,
    (doc ->> '$.stock.market_division_code') AS market_division_code,
    try_strptime(day_text, '%Y%m%d')::DATE AS price_date, collected_at,
    n[1] AS open_price, n[2] AS high_price, n[3] AS low_price, n[4] AS close_price,
    n[5] AS volume_accumulated, n[6] AS trade_amount_accumulated, n[7] AS change_rate
FROM texts
WHERE regexp_full_match(day_text, '\d{8}') AND price_date IS NOT NULL
