SELECT
    stage, coalesce(orders, 0)::BIGINT AS orders_count, row_count, coalesce(units, 0)::BIGINT AS items_sold,
    coalesce(gross, 0)::DECIMAL(20, 2) AS gross_revenue, coalesce(net, 0)::DECIMAL(20, 4) AS net_revenue
FROM (
    SELECT
        'bronze' AS stage, (SELECT count(*)
        FROM snapshot_scan) AS orders, count(*) AS row_count, sum(quantity) AS units,
        sum(quantity * unit_price::DECIMAL(20, 2)) AS gross,
        sum(quantity * unit_price::DECIMAL(20, 2) * (1 - discount_pct)) AS net
    FROM day_raw_lines
    UNION ALL
    SELECT 'silver', (SELECT count(*) FROM day_orders), count(*), sum(quantity), sum(gross), sum(net) FROM day_lines
    UNION ALL
    SELECT 'gold', sum(orders_count), count(*), sum(items_sold), sum(gross_revenue), sum(net_revenue)
    FROM sales_monthly_by_region
    UNION ALL
    SELECT
        'warehouse', sum(orders_count), count(*), sum(items_sold),
        sum(gross_revenue), sum(net_revenue)::DECIMAL(20, 4)
    FROM conform_fact_types
)
