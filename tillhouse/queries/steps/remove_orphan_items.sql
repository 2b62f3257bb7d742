SELECT * FROM day_raw_lines SEMI JOIN day_orders USING (order_id)
