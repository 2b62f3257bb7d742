SELECT
    row_number() OVER (ORDER BY first_seen, customer_id) AS customer_key, customer_id, first_seen, last_seen,
    count(*) AS orders_count, min(order_ts) AS first_order_ts, last(region ORDER BY order_ts, order_id) AS region
FROM (
    SELECT *, min(ingestion_date) OVER own AS first_seen, max(ingestion_date) OVER own AS last_seen
    FROM clean_orders
    WINDOW own AS (PARTITION BY customer_id)
)
WHERE ingestion_date = last_seen
GROUP BY customer_id, first_seen, last_seen
