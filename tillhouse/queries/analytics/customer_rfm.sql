SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_id, (DATE '2026-01-12' - max(order_ts)::DATE)::INT AS recency_days, count(*) AS orders_count,
        sum(net_revenue)::DECIMAL(20, 4) AS net_revenue
    FROM order_totals
    GROUP BY ALL
)
