SELECT region, year, month, net_revenue
FROM upsert_fact_sales
JOIN load_dim_time USING (time_id)
JOIN load_dim_region USING (region_id)
