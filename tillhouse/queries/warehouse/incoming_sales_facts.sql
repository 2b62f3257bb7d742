SELECT time_id, region_id, orders_count, items_sold, gross_revenue, net_revenue, aov_net
FROM conform_fact_types
JOIN load_dim_time USING (year, month)
JOIN load_dim_region USING (region)
