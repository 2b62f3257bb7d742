SELECT order_id, region, year, month FROM day_orders
