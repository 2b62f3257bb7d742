SELECT *, (((net_revenue * 200)::HUGEINT + orders_count) // (2 * orders_count) * 0.01)::DECIMAL(18, 2) AS aov_net
FROM (
    SELECT grain, member, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue, sum(orders_count)::BIGINT AS orders_count
    FROM (
        SELECT 'month' AS grain, printf('%04d-%02d', year, month) AS member, * FROM conform_fact_types
        UNION ALL
        SELECT 'region', region, * FROM conform_fact_types
    )
    GROUP BY ALL
)
