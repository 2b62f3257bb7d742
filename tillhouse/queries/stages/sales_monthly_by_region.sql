SELECT * EXCLUDE (ingestion_date) FROM backfill_snapshots WHERE ingestion_date = DATE '2026-01-12'
