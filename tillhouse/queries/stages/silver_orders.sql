SELECT order_id, order_ts, customer_id, region, payment_method, order_status, currency, ingestion_date
FROM day_orders
