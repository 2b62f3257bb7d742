SELECT
    ingestion_date, order_id, previous_date,
    CASE
        WHEN new_ts IS NULL THEN 'removed'
        WHEN old_ts IS NULL AND new_ts < previous_date THEN 'late'
        WHEN old_ts IS NULL THEN 'added'
        ELSE 'changed'
    END AS change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM (
    SELECT
        ingestion_date, order_id, later.order_ts AS new_ts, earlier.order_ts AS old_ts,
        concat_ws(
            ',',
            CASE WHEN later.order_ts IS DISTINCT FROM earlier.order_ts THEN 'order_ts' END,
            CASE WHEN later.customer_id IS DISTINCT FROM earlier.customer_id THEN 'customer_id' END,
            CASE WHEN later.region IS DISTINCT FROM earlier.region THEN 'region' END,
            CASE WHEN later.payment_method IS DISTINCT FROM earlier.payment_method THEN 'payment_method' END,
            CASE WHEN later.order_status IS DISTINCT FROM earlier.order_status THEN 'order_status' END,
            CASE WHEN later.currency IS DISTINCT FROM earlier.currency THEN 'currency' END
        ) AS differing
    FROM clean_orders AS later
    FULL JOIN (
        SELECT clean_orders.* REPLACE (next_date AS ingestion_date)
        FROM clean_orders
        JOIN snapshot_calendar USING (ingestion_date)
    ) AS earlier USING (ingestion_date, order_id)
)
JOIN snapshot_calendar USING (ingestion_date)
WHERE previous_date IS NOT NULL AND differing <> ''
