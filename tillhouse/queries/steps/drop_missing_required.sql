SELECT * FROM snapshot_scan WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL
