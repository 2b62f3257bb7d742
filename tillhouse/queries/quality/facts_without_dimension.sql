SELECT time_id, region_id, year IS NULL AS missing_time, region IS NULL AS missing_region, orders_count, net_revenue
FROM wh_fact_sales
LEFT JOIN wh_dim_time USING (time_id)
LEFT JOIN wh_dim_region USING (region_id)
WHERE missing_time OR missing_region
