SELECT 'dim_time_rows' AS check_name, count(*) AS row_count, NULL::BOOLEAN AS passed FROM wh_dim_time
UNION ALL SELECT 'dim_region_rows', count(*), NULL FROM wh_dim_region
UNION ALL SELECT 'fact_sales_monthly_rows', count(*), NULL FROM wh_fact_sales
UNION ALL SELECT 'fact_top_products_monthly_rows', count(*), NULL FROM wh_fact_top_products
UNION ALL SELECT 'missing_time_dim', count(*), count(*) = 0 FROM wh_fact_sales ANTI JOIN wh_dim_time USING (time_id)
UNION ALL SELECT 'missing_region_dim', count(*), count(*) = 0
    FROM wh_fact_sales ANTI JOIN wh_dim_region USING (region_id)
UNION ALL SELECT 'negative_revenue_rows', count(*), count(*) = 0 FROM wh_fact_sales WHERE net_revenue < 0
UNION ALL SELECT 'negative_aov_rows', count(*), count(*) = 0
    FROM wh_fact_sales WHERE orders_count > 0 AND net_revenue < 0
UNION ALL SELECT 'negative_items_sold_rows', count(*), count(*) = 0 FROM wh_fact_sales WHERE items_sold < 0
UNION ALL SELECT 'negative_orders_rows', count(*), count(*) = 0 FROM wh_fact_sales WHERE orders_count < 0
