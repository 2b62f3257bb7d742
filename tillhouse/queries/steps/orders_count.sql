SELECT region, year, month, count(DISTINCT order_id) AS orders_count FROM day_orders GROUP BY ALL
