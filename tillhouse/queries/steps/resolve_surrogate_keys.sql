SELECT region, year, month, time_id, region_id
FROM sales_monthly_by_region
JOIN load_dim_time USING (year, month)
JOIN load_dim_region USING (region)
