SELECT * FROM top_products_monthly
