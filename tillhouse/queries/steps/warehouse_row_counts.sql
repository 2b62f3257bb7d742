SELECT 'dim_time' AS table_name, count(*) AS row_count FROM load_dim_time
UNION ALL SELECT 'dim_region', count(*) FROM load_dim_region
UNION ALL SELECT 'fact_sales_monthly', count(*) FROM incoming_sales_facts
UNION ALL SELECT 'fact_top_products_monthly', count(*) FROM incoming_product_facts
