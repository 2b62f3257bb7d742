SELECT
    *,
    sum(items_sold) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS items_7d,
    sum(items_sold) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS items_28d,
    sum(net_revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::DECIMAL(20, 4) AS net_28d
FROM (
    SELECT
        product_id, order_ts::DATE AS order_date,
        sum(quantity)::BIGINT AS items_sold, sum(net)::DECIMAL(20, 4) AS net_revenue
    FROM day_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)
