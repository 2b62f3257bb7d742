SELECT
    order_id, customer_id, order_ts,
    row_number() OVER own AS order_no,
    (order_ts::DATE - lag(order_ts::DATE) OVER own)::INT AS days_since_previous,
    net_revenue,
    sum(net_revenue) OVER own::DECIMAL(20, 4) AS net_to_date
FROM order_totals
WINDOW own AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
