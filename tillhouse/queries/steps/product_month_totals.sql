SELECT * EXCLUDE (ingestion_date) FROM product_months WHERE ingestion_date = DATE '2026-01-12'
