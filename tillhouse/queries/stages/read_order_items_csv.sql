SELECT
    row_seq, good[1] AS order_id, good[2]::INT AS line_id, good[3] AS product_id, good[4]::INT AS quantity,
    good[5]::DECIMAL(12, 2) AS unit_price, good[6]::DECIMAL(4, 2) AS discount_pct, good[7]::DATE AS ingestion_date,
    problem
FROM (
    SELECT
        row_seq,
        CASE
            WHEN len(fields) IS DISTINCT FROM 7 THEN 'shape'
            WHEN NOT regexp_full_match(fields[2], '-?[0-9]+(\.0+)?') THEN 'value'
            WHEN NOT regexp_full_match(fields[4], '-?[0-9]+(\.0+)?') THEN 'value'
            WHEN NOT regexp_full_match(fields[5], '-?[0-9]+(\.[0-9]+)?') THEN 'value'
            WHEN NOT regexp_full_match(fields[6], '-?[0-9]+(\.[0-9]+)?') THEN 'value'
            WHEN fields[2] IS NOT NULL AND try_cast(fields[2] AS INT) IS NULL THEN 'value'
            WHEN fields[4] IS NOT NULL AND try_cast(fields[4] AS INT) IS NULL THEN 'value'
            WHEN fields[5] IS NOT NULL AND (abs(try_cast(fields[5] AS DECIMAL(18, 2))) < 1e10) IS NOT TRUE THEN 'value'
            WHEN fields[6] IS NOT NULL AND (abs(try_cast(fields[6] AS DECIMAL(18, 2))) < 100) IS NOT TRUE THEN 'value'
            WHEN fields[7] IS DISTINCT FROM try_cast(fields[7] AS DATE)::VARCHAR OR length(fields[7]) <> 10 THEN 'value'
        END AS problem,
        CASE WHEN problem IS NULL THEN fields END AS good
    FROM delivered_fields
    WHERE dataset = 'order_items'
)
