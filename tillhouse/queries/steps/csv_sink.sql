SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(product_id, '') AS product_id) FROM day_raw_lines
