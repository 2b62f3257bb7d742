SELECT
    row_seq, good[1] AS order_id, good[2]::TIMESTAMP AS order_ts, good[3] AS customer_id, good[4] AS region,
    good[5] AS payment_method, good[6] AS order_status, good[7] AS currency, good[8]::DATE AS ingestion_date, problem
FROM (
    SELECT
        row_seq,
        CASE
            WHEN len(fields) IS DISTINCT FROM 8 THEN 'shape'
            WHEN fields[2] IS DISTINCT FROM try_cast(fields[2] AS TIMESTAMP)::VARCHAR
                OR length(fields[2]) <> 19 THEN 'value'
            WHEN fields[8] IS DISTINCT FROM try_cast(fields[8] AS DATE)::VARCHAR OR length(fields[8]) <> 10 THEN 'value'
        END AS problem,
        CASE WHEN problem IS NULL THEN fields END AS good
    FROM delivered_fields
    WHERE dataset = 'orders'
)
