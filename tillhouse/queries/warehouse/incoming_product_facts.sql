SELECT time_id, product_id, items_sold, round(net_revenue, 2)::DECIMAL(18, 2) AS net_revenue, rank_by_net_revenue
FROM top_products_monthly
JOIN load_dim_time USING (year, month)
