SELECT batch_id, region, year, month, orders_count, items_sold, gross_revenue, net_revenue, aov_net
FROM standing_and_waiting_facts
JOIN wh_dim_time USING (time_id)
JOIN wh_dim_region USING (region_id)
