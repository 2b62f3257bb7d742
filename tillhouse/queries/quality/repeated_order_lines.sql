SELECT
    order_id, line_id, count(*) AS copies, count(*) FILTER (copy_no = 1) AS versions,
    sum(net)::DECIMAL(20, 4) AS net_revenue,
    coalesce(sum(net) FILTER (copy_no > 1), 0)::DECIMAL(20, 4) AS repeated_net
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id, line_id, product_id, quantity, unit_price, discount_pct) AS copy_no
    FROM day_lines
    WHERE line_id IS NOT NULL
)
GROUP BY order_id, line_id
HAVING copies > 1
