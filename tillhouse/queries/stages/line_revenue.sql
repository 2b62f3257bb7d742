SELECT * EXCLUDE (ingestion_date) FROM stream_line_revenue WHERE ingestion_date = DATE '2026-01-12'
