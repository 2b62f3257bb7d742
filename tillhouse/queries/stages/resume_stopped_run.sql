SELECT 'silver_orders' AS table_name, count(*) AS row_count, NULL::BIGINT AS units, 1 AS attempt FROM silver_orders
UNION ALL SELECT 'silver_order_items', count(*), coalesce(sum(quantity), 0)::BIGINT, 1 FROM silver_order_items
UNION ALL SELECT 'sales_monthly_by_region', count(*), coalesce(sum(items_sold), 0)::BIGINT, 1
    FROM sales_monthly_by_region
UNION ALL SELECT 'top_products_monthly', count(*), coalesce(sum(items_sold), 0)::BIGINT, 2 FROM top_products_monthly
UNION ALL SELECT 'dim_time', count(DISTINCT (year, month)), NULL, 2 FROM sales_monthly_by_region
UNION ALL SELECT 'dim_region', count(DISTINCT region), NULL, 2 FROM sales_monthly_by_region
UNION ALL SELECT 'fact_sales_monthly', count(*), coalesce(sum(items_sold), 0)::BIGINT, 2 FROM sales_monthly_by_region
UNION ALL SELECT 'fact_top_products_monthly', count(*), coalesce(sum(items_sold), 0)::BIGINT, 2
    FROM top_products_monthly
