SELECT
    coalesce(nullif(concat_ws(
        ',',
        CASE WHEN grouping(year) = 0 THEN 'year' END,
        CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
        CASE WHEN grouping(order_status) = 0 THEN 'order_status' END
    ), ''), 'total') AS grouped_by,
    year, region, payment_method, order_status,
    count(*) AS orders_count,
    count(DISTINCT customer_id) AS customers,
    sum(items_sold)::BIGINT AS items_sold,
    sum(net_revenue)::DECIMAL(20, 4) AS net_revenue
FROM day_orders
JOIN (SELECT order_id, items_sold, net_revenue FROM order_totals) USING (order_id)
GROUP BY CUBE (year, region, payment_method, order_status)
HAVING count(*) > 0
