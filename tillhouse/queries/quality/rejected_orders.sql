SELECT
    raw.row_seq, ingestion_date, order_id, raw.order_ts, raw.customer_id,
    CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN raw.order_ts IS NULL THEN 'missing_order_ts'
        WHEN raw.customer_id IS NULL THEN 'missing_customer_id'
        ELSE 'duplicate'
    END AS reason,
    kept.row_seq AS kept_row_seq
FROM bronze_orders AS raw
LEFT JOIN clean_orders AS kept USING (ingestion_date, order_id)
WHERE raw.row_seq IS DISTINCT FROM kept.row_seq
