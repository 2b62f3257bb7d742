SELECT *, true AS is_reloaded FROM incoming_product_facts
UNION ALL
SELECT *, false FROM wh_fact_top_products
WHERE time_id NOT IN (SELECT time_id FROM load_dim_time JOIN sales_monthly_by_region USING (year, month))
