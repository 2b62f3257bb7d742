SELECT * FROM clean_lines WHERE ingestion_date = DATE '2026-01-12'
