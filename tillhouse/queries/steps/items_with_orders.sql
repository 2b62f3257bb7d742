SELECT order_id, line_id, product_id, quantity, unit_price, discount_pct, region, year, month FROM day_lines
