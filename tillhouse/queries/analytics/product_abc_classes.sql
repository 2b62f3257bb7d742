SELECT
    *,
    CASE
        WHEN (cumulative_net - net_revenue) * 100 < 80 * sum(net_revenue) OVER () THEN 'A'
        WHEN (cumulative_net - net_revenue) * 100 < 95 * sum(net_revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *, row_number() OVER best_first AS sales_position,
        sum(net_revenue) OVER best_first::DECIMAL(20, 4) AS cumulative_net
    FROM (SELECT product_id, sum(net_revenue)::DECIMAL(20, 4) AS net_revenue FROM product_month_totals GROUP BY ALL)
    WINDOW best_first AS (ORDER BY net_revenue DESC, product_id)
)
