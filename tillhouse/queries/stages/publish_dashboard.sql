-- Decimals divide as doubles, so ratios are rounded in whole numbers.
WITH totals AS (
    SELECT
        year, month, region AS member, sum(net_revenue) AS net, sum(orders_count) AS orders, sum(items_sold) AS items,
        ((net * 200)::HUGEINT + orders) // (2 * orders) * 0.01 AS aov
    FROM run_end_to_end
    GROUP BY GROUPING SETS ((year, month), (region))
), by_month AS (
    SELECT
        *, nullif(lag(net) OVER (ORDER BY year, month) * 100, 0)::HUGEINT AS base,
        (net * 100)::HUGEINT - base AS change
    FROM totals
    WHERE member IS NULL
), sold AS (
    SELECT
        year(order_ts)::INT AS year, month(order_ts)::INT AS month, product_id AS member, sum(quantity) AS items,
        coalesce(sum(quantity * unit_price::DECIMAL(20, 2) * (1 - discount_pct)), 0) AS net
    FROM bronze_to_silver
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT 'monthly_net' AS report, year, month, member, net::DECIMAL(24, 4) AS value FROM by_month
    UNION ALL SELECT 'monthly_orders', year, month, member, orders::DECIMAL(24, 4) FROM by_month
    UNION ALL SELECT 'monthly_items', year, month, member, items::DECIMAL(24, 4) FROM by_month
    UNION ALL SELECT 'monthly_aov', year, month, member, aov::DECIMAL(24, 4) FROM by_month
    UNION ALL SELECT
        'monthly_growth', year, month, member,
        (sign(change) * ((abs(change) * 20000 + base) // (2 * base)) * 0.0001)::DECIMAL(24, 4)
    FROM by_month
    UNION ALL SELECT 'region_net', year, month, member, net::DECIMAL(24, 4) FROM totals WHERE year IS NULL
    UNION ALL SELECT 'region_aov', year, month, member, aov::DECIMAL(24, 4) FROM totals WHERE year IS NULL
    UNION ALL SELECT 'top_by_revenue', year, month, member, net::DECIMAL(24, 4) FROM sold
    UNION ALL SELECT 'top_by_quantity', year, month, member, items::DECIMAL(24, 4) FROM sold
)
SELECT
    *,
    CASE WHEN report LIKE 'top%' THEN dense_rank() OVER (PARTITION BY report, year, month ORDER BY value DESC) END::INT
        AS product_rank
FROM figures
QUALIFY coalesce(product_rank, 1) <= 10
