SELECT *, min(ingestion_date) OVER own AS first_seen
FROM stream_silver_orders
WINDOW own AS (PARTITION BY order_id)
QUALIFY ingestion_date = max(ingestion_date) OVER own
