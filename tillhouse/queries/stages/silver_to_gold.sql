SELECT 'sales' AS mart, region AS member, * EXCLUDE (region) FROM sales_monthly_by_region
UNION ALL BY NAME
SELECT 'top_products' AS mart, product_id AS member, * EXCLUDE (product_id) FROM top_products_monthly
