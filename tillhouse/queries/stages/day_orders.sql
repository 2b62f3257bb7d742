SELECT * FROM clean_orders WHERE ingestion_date = DATE '2026-01-12'
