SELECT
    'sales' AS fact, time_id, region AS member, region_id,
    orders_count, items_sold, gross_revenue, net_revenue, aov_net
FROM incoming_sales_facts
JOIN load_dim_region USING (region_id)
UNION ALL BY NAME
SELECT 'top_products' AS fact, product_id AS member, * EXCLUDE (product_id) FROM incoming_product_facts
