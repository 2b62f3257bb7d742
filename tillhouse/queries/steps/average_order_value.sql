SELECT region, year, month, net_revenue, orders_count, aov_net FROM sales_monthly_by_region
