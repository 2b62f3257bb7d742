-- The first complete copy of each order in each snapshot, with its month.
SELECT
    * REPLACE (coalesce(region, 'Unknown') AS region, coalesce(payment_method, 'Unknown') AS payment_method),
    year(order_ts)::INT AS year,
    month(order_ts)::INT AS month
FROM bronze_orders
WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingestion_date, order_id ORDER BY row_seq) = 1
