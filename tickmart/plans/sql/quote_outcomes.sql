-- uses: broker_fields
SELECT *,
    CASE
        WHEN collected_at IS NULL THEN 'unreadable'
        WHEN isodow(collected_at) > 5 OR strftime(collected_at, '%H:%M') NOT BETWEEN '09:00'
            AND '15:30' THEN 'off_hours'
        WHEN rt_cd = '0' AND has_stock AND own_id = collection_id
            AND (output ->> 'stck_prpr') <> '' AND (output ->> 'stck_oprc') <> ''
            AND (output ->> 'stck_hgpr') <> '' AND (output ->> 'stck_lwpr') <> '' THEN 'silver'
        ELSE 'failed_check'
    END AS outcome
FROM broker_fields
WHERE doc IS NULL OR tr_id = 'FHKST01010100'
