SELECT DISTINCT order_id, product_id FROM day_lines WHERE product_id IS NOT NULL
