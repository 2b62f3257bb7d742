SELECT *, dense_rank() OVER (PARTITION BY year, month ORDER BY net_revenue DESC)::INT AS rank_by_net_revenue
FROM product_month_totals
