SELECT
    order_id, line_id, time_id, region_id, customer_key, product_key, quantity, unit_price, discount_pct,
    gross::DECIMAL(20, 2) AS gross_line_revenue, (gross * (1 - discount_pct))::DECIMAL(20, 4) AS net_line_revenue
FROM day_lines
JOIN load_dim_time USING (year, month)
JOIN load_dim_region USING (region)
JOIN load_dim_customer USING (customer_id)
LEFT JOIN load_dim_product USING (product_id)
