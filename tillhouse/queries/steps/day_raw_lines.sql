SELECT * FROM bronze_order_items WHERE ingestion_date = DATE '2026-01-12'
