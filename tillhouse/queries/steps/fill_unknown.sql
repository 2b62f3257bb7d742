SELECT * REPLACE (coalesce(region, 'Unknown') AS region, coalesce(payment_method, 'Unknown') AS payment_method)
FROM snapshot_scan
