SELECT
    *,
    dense_rank() OVER (PARTITION BY ingestion_date, year, month ORDER BY net_revenue DESC)::INT AS rank_by_net_revenue
FROM product_months
QUALIFY rank_by_net_revenue <= 10
