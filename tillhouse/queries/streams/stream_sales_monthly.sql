SELECT * FROM backfill_snapshots
