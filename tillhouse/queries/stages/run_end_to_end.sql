WITH priced AS (
    SELECT
        *, year(order_ts)::INT AS year, month(order_ts)::INT AS month,
        quantity * unit_price::DECIMAL(20, 2) AS gross, coalesce(gross * (1 - discount_pct), 0) AS net
    FROM bronze_to_silver
), ranked AS (
    SELECT year, month
    FROM priced
    WHERE product_id IS NOT NULL
    GROUP BY product_id, year, month
    QUALIFY dense_rank() OVER (PARTITION BY year, month ORDER BY sum(net) DESC) <= 10
), months AS (
    SELECT
        region, year, month, count(DISTINCT order_id) AS orders_count,
        sum(quantity) AS units, sum(gross) AS gross, sum(net) AS net
    FROM priced
    GROUP BY ALL
    HAVING count(quantity) > 0
)
SELECT
    region, year, month, orders_count, units::BIGINT AS items_sold, gross::DECIMAL(18, 2) AS gross_revenue,
    round(net, 2)::DECIMAL(18, 2) AS net_revenue,
    (((net * 10000)::HUGEINT + 50 * orders_count) // (100 * orders_count))::DECIMAL(18, 0) * 0.01 AS aov_net,
    (SELECT count(*) FROM ranked WHERE (ranked.year, ranked.month) = (months.year, months.month)) AS top_product_rows
FROM months
