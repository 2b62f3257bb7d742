SELECT
    order_id, order_ts, customer_id, coalesce(region, 'Unknown') AS region,
    coalesce(payment_method, 'Unknown') AS payment_method, order_status, currency,
    line_id, product_id, quantity, unit_price,
    CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 0.30 THEN 0.30 ELSE discount_pct END::DECIMAL(4, 2)
        AS discount_pct,
    DATE '2026-01-12' AS ingestion_date
FROM (
    SELECT * FROM read_orders_csv
    WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_seq) = 1
)
LEFT JOIN (SELECT * FROM read_order_items_csv WHERE quantity > 0 AND unit_price > 0) USING (order_id)
