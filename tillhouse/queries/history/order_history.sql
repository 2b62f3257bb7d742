SELECT
    order_id, order_ts, customer_id, region, payment_method, order_status, currency,
    row_number() OVER (PARTITION BY order_id ORDER BY min(ingestion_date))::INT AS version_no,
    min(ingestion_date) AS valid_from,
    last(next_date ORDER BY ingestion_date) AS valid_to
FROM (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY order_id, order_ts, customer_id, region, payment_method, order_status, currency
        ORDER BY snapshot_no
    ) AS run
    FROM clean_orders
    JOIN snapshot_calendar USING (ingestion_date)
)
GROUP BY order_id, order_ts, customer_id, region, payment_method, order_status, currency, run
