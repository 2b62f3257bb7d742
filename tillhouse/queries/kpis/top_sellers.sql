SELECT
    ranked_by, year, month, product_id, items_sold, net_revenue,
    dense_rank() OVER (PARTITION BY ranked_by, year, month ORDER BY measure DESC)::INT AS product_rank
FROM (
    SELECT 'net_revenue' AS ranked_by, net_revenue AS measure, * FROM product_month_totals
    UNION ALL
    SELECT 'items_sold', items_sold, * FROM product_month_totals
)
QUALIFY product_rank <= 10
