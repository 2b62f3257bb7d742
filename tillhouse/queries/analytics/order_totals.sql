SELECT
    order_id, head.order_ts, head.customer_id, head.region, order_status,
    count(quantity) AS line_count,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(gross), 0)::DECIMAL(20, 2) AS gross_revenue,
    coalesce(sum(net), 0)::DECIMAL(20, 4) AS net_revenue
FROM day_orders AS head
LEFT JOIN day_lines USING (order_id)
GROUP BY ALL
