SELECT
    ingestion_date, region, year, month, previous_date,
    coalesce(earlier.net_revenue, 0) AS previous_net,
    coalesce(later.orders_count, 0) - coalesce(earlier.orders_count, 0) AS orders_change,
    coalesce(later.items_sold, 0) - coalesce(earlier.items_sold, 0) AS items_change,
    (coalesce(later.net_revenue, 0) - previous_net)::DECIMAL(20, 4) AS net_change
FROM backfill_snapshots AS later
FULL JOIN (
    SELECT backfill_snapshots.* REPLACE (next_date AS ingestion_date)
    FROM backfill_snapshots
    JOIN snapshot_calendar USING (ingestion_date)
) AS earlier USING (ingestion_date, region, year, month)
JOIN snapshot_calendar USING (ingestion_date)
WHERE make_date(year, month, 1) < date_trunc('month', previous_date)
    AND (orders_change <> 0 OR items_change <> 0 OR net_change <> 0)
