SELECT * EXCLUDE (row_seq) FROM snapshot_scan
UNION ALL
SELECT * EXCLUDE (row_seq, problem) FROM read_orders_csv WHERE problem IS NULL
