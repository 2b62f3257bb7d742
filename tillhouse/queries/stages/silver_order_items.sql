SELECT order_id, line_id, product_id, quantity, unit_price, discount_pct, ingestion_date
FROM day_lines
