SELECT
    table_name, column_name, column_no::INT AS column_no,
    CASE
        WHEN column_name IN ('year', 'month', 'rank_by_net_revenue') THEN 'int'
        WHEN column_name IN ('region', 'product_id') THEN 'string'
        WHEN column_name IN ('gross_revenue', 'net_revenue', 'aov_net') THEN 'decimal(18,2)'
        ELSE 'bigint'
    END AS data_type,
    row_count
FROM (
    SELECT table_name, row_count, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (
        SELECT 'dim_time' AS table_name, count(*) AS row_count, ['time_id', 'year', 'month'] AS names FROM wh_dim_time
        UNION ALL SELECT 'dim_region', count(*), ['region_id', 'region'] FROM wh_dim_region
        UNION ALL SELECT 'fact_sales_monthly', 0,
            ['time_id', 'region_id', 'orders_count', 'items_sold', 'gross_revenue', 'net_revenue', 'aov_net']
        UNION ALL SELECT 'fact_top_products_monthly', 0,
            ['time_id', 'product_id', 'items_sold', 'net_revenue', 'rank_by_net_revenue']
    )
)
