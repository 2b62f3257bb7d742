SELECT
    row_seq, nullif(order_id, '') AS order_id, order_ts, nullif(customer_id, '') AS customer_id,
    nullif(region, '') AS region, nullif(payment_method, '') AS payment_method,
    nullif(order_status, '') AS order_status, nullif(currency, '') AS currency, ingestion_date
FROM bronze_orders
