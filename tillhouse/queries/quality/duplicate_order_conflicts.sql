SELECT
    ingestion_date, order_id, count(*) AS copies,
    count(DISTINCT (order_ts, customer_id, region, payment_method, order_status, currency)) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [order_ts]) > 1 THEN 'order_ts' END,
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
        CASE WHEN count(DISTINCT [payment_method]) > 1 THEN 'payment_method' END,
        CASE WHEN count(DISTINCT [order_status]) > 1 THEN 'order_status' END,
        CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END
    ) AS differing_columns,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM bronze_orders
WHERE order_id IS NOT NULL
GROUP BY ingestion_date, order_id
HAVING copies > 1
